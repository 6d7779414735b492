"""The columns, names and thresholds that define the analysis."""

from dataclasses import dataclass

# Spend categories in column order, and their display names for CSV headers and segment names.
FEATURES = ("fresh", "milk", "grocery", "frozen", "detergents_paper", "delicassen")
FEATURE_TITLES = (
    "Fresh",
    "Milk",
    "Grocery",
    "Frozen",
    "Detergents_Paper",
    "Delicassen",
)

# Context columns are used to profile segments, never as clustering features.
CODE_COLUMNS = ("channel_code", "region_code")
CODE_TITLES = ("Channel", "Region")
CHANNEL_NAMES = {1: "Horeca", 2: "Retail"}

VALUE_COLUMNS = CODE_COLUMNS + FEATURES

# Diagnostic thresholds. Level pairs are the exclusive lower bounds for (moderate, high).
STRONG_CORRELATION = 0.6
OUTLIER_IQR_MULTIPLIER = 1.5
SKEW_LEVELS = (0.5, 1.0)
VIF_LEVELS = (5.0, 10.0)
ALIGNED_MAJORITY_PCT = 70.0

# Resolution of the chart data tables.
CHART_BINS = 30
DENSITY_POINTS = 200
DENDROGRAM_LEAVES = 30

# The k of the prototype set used to score the feeds, and the lateness threshold for invoice lines.
SCORING_K = 3
LATE_AFTER_HOURS = 168


@dataclass(frozen=True)
class Settings:
    """Model-fitting parameters and stability criteria for segment counts."""

    seed: int = 42
    n_starts: int = 20
    max_iterations: int = 300
    tolerance: float = 1e-4
    sweep_ks: tuple[int, ...] = tuple(range(2, 11))
    candidate_ks: tuple[int, ...] = (2, 3, 4)
    stability_seeds: tuple[int, ...] = (42, 7, 123, 2024, 99)
    n_bootstraps: int = 50
    stability_threshold: float = 0.75

    def __post_init__(self) -> None:
        if min(self.n_starts, self.max_iterations, self.n_bootstraps) < 1:
            raise ValueError(
                "It takes at least one start, one iteration and one bootstrap."
            )
        if min(self.sweep_ks, default=0) < 2 or min(self.candidate_ks, default=0) < 2:
            raise ValueError(
                "Sweep and candidates each need a segment count, and all counts must be at least 2."
            )
        if min((self.seed, *self.stability_seeds)) < 0:
            raise ValueError("Seeds must not be negative.")


DEFAULTS = Settings()
