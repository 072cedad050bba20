"""Reports on when and where stockouts occurred. None of them depends on model estimates."""
