"""Constants of the click log and of the recommendation job, gathered in one frozen object.

Every operator takes its constants from a :class:`JobConfig`, so a caller can move the cutoff,
change the qualifying modules or shrink training without touching the operators.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

# The text the log exporter writes for a missing value.
MISSING_TOKEN = "\\N"

# Separators inside a packed event body: between entries, and between key and value.
ENTRY_SEP = "\x02"
KEY_VALUE_SEP = "\x03"

# Positions (0-based) of the page module and of the product id inside an event body.
MODULE_ENTRY = 3
PRODUCT_ENTRY = 6

# Event code of a product click, and the seven page modules whose clicks count.
CLICK_EVENT = "h320057"
QUALIFYING_MODULES = (
    "hczoi_good_best",
    "hczoi_good_accident",
    "hczoi_good_fitness",
    "hczoi_good_trip",
    "hczoi_good_estate",
    "hczoi_good_company",
    "hczoi_good_special",
)
MODULE_PREFIX = "hczoi_"

# Product ids are 11 to 14 ASCII digits; characters 3 and 4 are a year code.
PRODUCT_ID_PATTERN = r"\A[0-9]{11,14}\z"
YEAR_CODES = ("18", "19", "20")

# Names of the nine title rules, in the order their count columns appear.
TITLE_RULES = ("accident", "shanghai", "travel", "safe", "pet", "home", "child", "women", "car")

# City tier of a city missing from the tier table.
DEFAULT_CITY_TIER = 4


def module_suffix(module: str) -> str:
    """``hczoi_good_best`` -> ``best``: the suffix used in count column names."""
    return module[len("hczoi_good_"):] if module.startswith("hczoi_good_") else module


@dataclass(frozen=True)
class ModelConfig:
    """Settings of the boosted-tree click model and its cross-fit."""

    n_folds: int = 5
    seed: int = 42
    # Number and size of the trees.
    max_iter: int = 30
    max_depth: int = 3
    max_leaves: int = 8
    step_size: float = 0.199
    # Share of the pairs that a tree sees, drawn anew every so many trees, and share of its questions.
    subsampling_rate: float = 0.837
    resample_every: int = 1
    column_rate: float = 1.0
    # Penalties on a leaf's value: l1 on its size, l2 on its square.
    l1: float = 0.0
    l2: float = 1.0
    # Least gain of a split, and least curvature of the loss (about the number of unsure pairs) on either side.
    min_gain: float = 1e-6
    min_curvature: float = 0.1
    # Boosting stops when the loss on this share of the training users hasn't fallen for ``patience`` trees.
    early_stop_share: float = 0.15
    patience: int = 5
    # Bins per feature of the multiclass forest.
    max_bins: int = 32


@dataclass(frozen=True)
class JobConfig:
    """Constants of one recommendation job, with the defaults the jobs run with."""

    cutoff: int = 20200421
    click_event: str = CLICK_EVENT
    modules: tuple[str, ...] = QUALIFYING_MODULES
    year_codes: tuple[str, ...] = YEAR_CODES
    rules: tuple[str, ...] = TITLE_RULES
    k: int = 3
    # A feature is kept when more than this share of train users have it non-zero.
    min_feature_share: float = 0.001
    # Share of each user's negative pairs that the click models train on; all pairs are scored.
    negative_ratio: float = 1.0
    seed: int = 42
    # Indicator families built from per-user value sets.
    set_families: tuple[str, ...] = ("tier", "product", "title")
    # How the candidate enters the model: "one_hot" (main) or "ordinal" (baseline).
    candidate_encoding: str = "one_hot"
    # Baseline extras: normalised network and OS sets and one-hot of their greatest value.
    net_os_features: bool = False
    # Pair features: the user's own history clicks on the candidate, their share of the user's
    # clicks, and the candidate's share of all history clicks. They state directly the
    # user-product x candidate interaction that the one-hot features leave to the trees.
    pair_features: bool = False
    model: ModelConfig = field(default_factory=ModelConfig)

    def with_model(self, **kwargs) -> JobConfig:
        return replace(self, model=replace(self.model, **kwargs))


MAIN = JobConfig()
BASELINE = JobConfig(
    set_families=("tier", "product", "title", "net", "os"),
    candidate_encoding="ordinal",
    net_os_features=True,
)
