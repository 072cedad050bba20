"""Feature sets and hyperparameters for the per-series models."""

from dataclasses import dataclass

from shelfgap.functions.dates import WEEKDAYS

WEEKDAY_FEATURES = tuple(name.lower() for name in WEEKDAYS)


@dataclass(frozen=True)
class ModelSpec:
    """A named feature set and its random forest hyperparameters.

    Each forest is trained on a random sample of at most ``max_train_rows`` rows of its series. The
    default covers decades of daily rows, so only a series inflated by bad keys exceeds it.
    """

    name: str
    measures: tuple[str, ...]
    n_trees: int = 100
    split_features: int = 3
    val_fraction: float = 0.1
    seed: int = 0
    max_train_rows: int = 20_000

    @property
    def features(self) -> tuple[str, ...]:
        """The measures followed by the seven weekday indicators."""
        return (*self.measures, *WEEKDAY_FEATURES)


# The two feature sets in use. Their names match the model names in the shared result table.
DEPARTMENT_MODEL = ModelSpec(
    "SKU_STR_DINV_SSales_DGradeSI_no_max_features",
    ("department_inventory", "style_sales", "dpt_grade_class_si"),
)
STYLE_MODEL = ModelSpec(
    "SKU_STR_DCSINV_DCSSales_DCSSI_DCSGradeSI_no_max_features",
    ("style_inventory", "style_sales", "store_style_si", "dpt_grade_style_si"),
)
