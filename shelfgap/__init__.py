"""PySpark jobs that estimate retail demand lost to stock-outs.

``functions`` contains column expressions, ``operators`` DataFrame transforms, ``sources`` readers
and writers, ``plans`` end-to-end batch jobs and reports, and ``streaming`` the streaming versions.
"""

__version__ = "0.1.0"
