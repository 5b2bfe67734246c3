"""Constants of the January infestation recipe, kept in one place so every job agrees."""

from __future__ import annotations

from dataclasses import dataclass, field

# A measurement strictly above this many nymphs per stem labels a lot-year infested.
PLAGUE_THRESHOLD = 0.50
# Target years left out of the training spine (a season without usable monitoring).
EXCLUDED_SPINE_YEARS = (2021,)
# Month bands of the season-assignment rule.
CORE_RAINY_MONTHS = (5, 10)
LATE_REVIEW_MONTHS = (11, 12)
RULE_CORE = "rainy_core_may_oct"
RULE_LATE = "late_nov_dec_review"
RULE_EARLY = "early_jan_apr_review"
RULE_MISSING = "missing_date"
# Climate summaries cover June to October.
CLIMATE_MONTHS = (6, 10)
# Production records count when closed on or before this day of the target year.
PRODUCTION_CUTOFF_MONTH_DAY = (1, 31)
# Close dates before this day are treated as placeholders.
PRODUCTION_MIN_DATE = "2000-01-01"
# Crop age is measured on the first day of these months of the target year.
CROP_AGE_MONTHS = (("jun", 6), ("jul", 7), ("aug", 8), ("sep", 9), ("oct", 10))
# ENSO bulletin seasons that cover the rainy season, in order.
CORE_FORECAST_SEASONS = ("AMJ", "MJJ", "JJA", "JAS", "ASO")
ENSO_PROBABILITIES = (("la_nina", "la_nina_pct"), ("neutral", "neutral_pct"),
                      ("el_nino", "el_nino_pct"))
ENSO_INDICES = ("oni", "nino34", "soi", "mei", "pdo", "amo")
# Lot keys that the shape source uses for "no key".
UNKEYABLE_LOT_KEYS = ("nan-nan",)

LABEL_RULE_TEXT = (
    "Lot-year (environmental_lot_key, calendar year of fecha) over non-repeated samples "
    "with both lot keys, a season and a date; valid measurement = ninfas_tallo not null and "
    "not flagged as a sampling error; clean label 1 when any valid value > 0.50, 0 when "
    "valid values exist and none exceeds it, null without valid values; year 2021 excluded.")

CATEGORICAL_FEATURES = (
    "prod_variedad", "prod_grupo_de_suelo", "prod_familia_de_suelo", "prod_grupo_de_humedad",
    "prod_codigo_zae", "prod_no_corte", "prod_estrato",
)

# Spine columns carried into the dataset (after record_id), in order.
SPINE_BLOCK = (
    "lot_key", "productivity_lot_key", "target_rainy_year", "plague_zafras", "ingenio",
    "mill_name", "first_visit", "last_visit", "n_observations", "n_core_rainy_observations",
    "n_edge_month_observations", "n_nymph_observations_raw", "n_valid_nymph_observations",
    "target_max_ninfas_raw", "target_max_valid_ninfas", "target_plague_gt_050_raw", "target",
    "target_status", "n_possible_sampling_error", "n_extreme_ninfas", "n_ninfas_outlier",
    "target_year_rules",
)


@dataclass(frozen=True)
class RunSettings:
    """Column roles and periods of a training run."""

    id_column: str = "record_id"
    target_column: str = "target"
    period_column: str = "target_rainy_year"
    train_periods: tuple[str, ...] = ("2015", "2016", "2017", "2018", "2019", "2020",
                                      "2022", "2023")
    evaluation_periods: tuple[str, ...] = ("2024", "2025")
    categorical_columns: tuple[str, ...] = CATEGORICAL_FEATURES
    metadata_columns: tuple[str, ...] = field(default_factory=lambda: tuple(
        c for c in SPINE_BLOCK if c not in ("target_rainy_year", "target"))
        + ("prod_source_zafra", "prod_cierre_date", "crop_start_date"))
    excluded_columns: tuple[str, ...] = ()
    min_train_periods: int = 1
    class_weight_mode: str = "balanced"
    seed: int = 42
    # Booster defaults.
    num_trees: int = 500
    learning_rate: float = 0.05
    max_depth: int = 6
    # The depth-6 booster default also floors a leaf's hessian sum at 1; with a logistic
    # hessian of at most 0.25 per row, that is at least four rows per leaf.
    min_rows_per_leaf: int = 4
    row_sampling: float = 1.0
    column_sampling: float = 1.0
    early_stopping_rounds: int = 50
    # Post-processing defaults.
    calibration_method: str = "none"
    threshold_strategy: str = "fixed"
    fixed_threshold: float = 0.5
    min_recall: float = 0.85
    stability_penalty: float = 0.0
    search_trials: int = 20
    search_metric: str = "average_precision"
    shap_rows: int = 1000

    def __post_init__(self):
        overlap = set(self.train_periods) & set(self.evaluation_periods)
        if overlap:
            raise ValueError(f"train and evaluation periods overlap: {sorted(overlap)}")
        if len(self.train_periods) <= self.min_train_periods:
            raise ValueError("min_train_periods leaves no walk-forward fold")
        if not 0.0 <= self.fixed_threshold <= 1.0:
            raise ValueError("fixed_threshold must lie in [0, 1]")
        if not 0.0 <= self.min_recall <= 1.0:
            raise ValueError("min_recall must lie in [0, 1]")
