"""Ready-to-run jobs over a folder of source tables.

Every function takes a Spark session and the folder holding the tables (one Parquet
file or folder per table, named as in :mod:`plaguecast.sources.tables`) and returns a
DataFrame.  Results stay lazy: nothing is collected here except small aggregates that
steer the plan (sizes, periods, fitted parameters).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plaguecast.plans import features
from plaguecast.plans import spine as spine_plan
from plaguecast.plans.dataset import build_training_dataset, inputs_from_tables
from plaguecast.sources.shapes import load_shape_snapshots as slim_shape_snapshot
from plaguecast.sources.tables import read_table


def _samples(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "pest_samples")


def _spine(spark: SparkSession, root: str) -> DataFrame:
    return spine_plan.label_spine(_samples(spark, root))


def _table_folder(spark: SparkSession, root: str, name: str) -> str:
    """The folder under the shared one where jobs over ``root`` keep a table between runs."""
    import hashlib
    from plaguecast.session import shared_dir
    return f"{shared_dir(spark)}/tables/{hashlib.sha256(root.encode()).hexdigest()[:16]}/{name}"


# ------------------------------------------------------------ label spine and history

def label_spine(spark: SparkSession, root: str) -> DataFrame:
    """The labelled lot-year spine (year 2021 excluded)."""
    return _spine(spark, root)


def season_assignment(spark: SparkSession, root: str) -> DataFrame:
    """Target rainy year and month rule of every eligible sample."""
    return spine_plan.season_assignment(_samples(spark, root))


def ml_ready_samples(spark: SparkSession, root: str) -> DataFrame:
    """Samples usable for modelling: record_id and measurement."""
    return spine_plan.ml_ready_samples(_samples(spark, root)).select("record_id", "ninfas_tallo")


def yearly_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Each lot's clean outcome per calendar year from core rainy-month samples."""
    return spine_plan.yearly_outcomes(_samples(spark, root))


def infestation_history_features(spark: SparkSession, root: str) -> DataFrame:
    """Own infestation history of each spine lot-year from strictly earlier years."""
    samples = _samples(spark, root)
    return features.infestation_history_features(
        spine_plan.label_spine(samples), spine_plan.yearly_outcomes(samples))


# ------------------------------------------------------------ feature families

def forecast_pivot(spark: SparkSession, root: str) -> DataFrame:
    """January ENSO bulletins pivoted to the five rainy-season windows."""
    return features.forecast_pivot(read_table(spark, root, "enso_outlook"))


def enso_features(spark: SparkSession, root: str) -> DataFrame:
    """January forecast and January index values of each spine lot-year's target year."""
    return features.enso_features(_spine(spark, root), read_table(spark, root, "enso_outlook"),
                                  read_table(spark, root, "enso_monthly"))


def rainy_season_climate(spark: SparkSession, root: str) -> DataFrame:
    """June-October climate per spine lot and calendar year."""
    return features.rainy_season_climate(read_table(spark, root, "lot_climate_pentads"),
                                         _spine(spark, root))


def climate_history_features(spark: SparkSession, root: str) -> DataFrame:
    """Average rainy-season climate of each spine lot-year's strictly earlier years."""
    return features.climate_history_features(_spine(spark, root),
                                             read_table(spark, root, "lot_climate_pentads"))


def production_close_dates(spark: SparkSession, root: str) -> DataFrame:
    """Production close dates parsed from text."""
    return features.production_close_dates(read_table(spark, root, "lot_production"))


def production_features(spark: SparkSession, root: str) -> DataFrame:
    """Latest production record closed by 31 January of each spine lot-year's target year."""
    return features.production_features(_spine(spark, root),
                                        read_table(spark, root, "lot_production"))


def load_shape_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Replace the snapshot table by the checked slim snapshot, report on it and return it.

    A key or not-null violation raises and writes nothing.
    """
    import json
    from plaguecast.session import write_text
    from plaguecast.sources.publish import read_current
    from plaguecast.sources.shapes import replace_snapshot_table
    work = _table_folder(spark, root, "shape-snapshots")
    report = replace_snapshot_table(spark, read_table(spark, root, "lot_shapes"), f"{work}/table")
    write_text(spark, f"{work}/report.json", json.dumps(report))
    return read_current(spark, f"{work}/table")


def shape_features(spark: SparkSession, root: str) -> DataFrame:
    """The shape snapshot of each spine lot-year's year, else the latest earlier one."""
    return features.shape_features(_spine(spark, root),
                                   slim_shape_snapshot(read_table(spark, root, "lot_shapes")))


def harvest_losses(spark: SparkSession, root: str) -> DataFrame:
    """Sugar lost to infestation per year and variety, from the harvest after each rainy season."""
    from plaguecast.plans.harvest import harvest_losses as losses
    return losses(_spine(spark, root), read_table(spark, root, "lot_production"))


# ------------------------------------------------------------ infestation in space

def neighbour_infestation_features(spark: SparkSession, root: str) -> DataFrame:
    """Earlier infestation of the lots within two kilometres of each spine lot-year."""
    from plaguecast.plans.spatial import neighbour_infestation_features as neighbours
    samples = _samples(spark, root)
    return neighbours(spine_plan.label_spine(samples), spine_plan.yearly_outcomes(samples),
                      slim_shape_snapshot(read_table(spark, root, "lot_shapes")))


def infestation_buffer_features(spark: SparkSession, root: str) -> DataFrame:
    """Known and infested area within a kilometre of each spine lot-year, from earlier years."""
    from plaguecast.plans.spatial import infestation_buffer_features as buffers
    samples = _samples(spark, root)
    return buffers(spine_plan.label_spine(samples), spine_plan.yearly_outcomes(samples),
                   read_table(spark, root, "lot_shapes"))


def nearest_climate_features(spark: SparkSession, root: str) -> DataFrame:
    """Climate history of each spine lot-year, from the nearest lot with one if it has none."""
    from plaguecast.plans.spatial import nearest_climate_features as nearest
    return nearest(_spine(spark, root), read_table(spark, root, "lot_climate_pentads"),
                   slim_shape_snapshot(read_table(spark, root, "lot_shapes")))


def infestation_zones(spark: SparkSession, root: str) -> DataFrame:
    """Each year's infested lots with the zone of close infested lots that they belong to."""
    from plaguecast.plans.spatial import infestation_zones as zones
    return zones(spine_plan.yearly_outcomes(_samples(spark, root)),
                 slim_shape_snapshot(read_table(spark, root, "lot_shapes")))


def locate_field_samples(spark: SparkSession, root: str) -> DataFrame:
    """The mapped lot in which each field sample was taken, beside its stated lot key."""
    from plaguecast.plans.spatial import locate_samples
    return locate_samples(_samples(spark, root), read_table(spark, root, "lot_shapes"))


# ------------------------------------------------------------ the training dataset

def training_dataset(spark: SparkSession, root: str) -> DataFrame:
    """The full 89-column point-in-time training dataset."""
    return build_training_dataset(inputs_from_tables(spark, root))


def _dataset_folder(spark: SparkSession, root: str) -> str:
    """The folder of all versions of the dataset that is built from these source files."""
    import hashlib
    import json
    from plaguecast.plans.dataset import build_identity
    from plaguecast.session import shared_dir
    identity = json.dumps([root, build_identity(spark, root)], sort_keys=True)
    return f"{shared_dir(spark)}/datasets/{hashlib.sha256(identity.encode()).hexdigest()[:16]}"


def _dataset_manifest(spark: SparkSession, root: str) -> dict:
    """Manifest of the written training dataset; built first if these sources have none yet."""
    from plaguecast.plans.dataset import build_and_write_dataset
    return build_and_write_dataset(spark, root, _dataset_folder(spark, root))


def _stored_dataset(spark: SparkSession, root: str) -> DataFrame:
    """The written training dataset, which every report and training job reads."""
    from plaguecast.sources.datasets import read_dataset
    return read_dataset(spark, _dataset_manifest(spark, root)["path"])


def training_dataset_keys(spark: SparkSession, root: str) -> DataFrame:
    """Write the training dataset with its manifest; return identity, label and status columns."""
    return _stored_dataset(spark, root).select(
        "record_id", "lot_key", "productivity_lot_key", "target_rainy_year", "target",
        "target_status")


def refresh_training_dataset(spark: SparkSession, root: str) -> DataFrame:
    """Append the delivery's accepted samples, write the next dataset version and list its changes.

    The accepted samples and the ingestion's progress are kept beside the dataset, so that a
    rerun after a stop continues where it was.
    """
    from plaguecast.plans.refresh import dataset_changes, write_refreshed_dataset
    from plaguecast.sources.datasets import read_dataset
    folder = _dataset_folder(spark, root)
    before = _dataset_manifest(spark, root)
    delivered = _accepted_samples(spark, root, f"{folder}/delivery")
    after = write_refreshed_dataset(spark, before, inputs_from_tables(spark, root), delivered, folder)
    return dataset_changes(read_dataset(spark, before["path"]), read_dataset(spark, after["path"]))


# ------------------------------------------------------------ constraints, audit and profiles

def check_sample_constraints(spark: SparkSession, root: str) -> DataFrame:
    """Key and not-null violations of the loaded field-sample table (empty is a pass)."""
    from plaguecast.sources.field_samples import sample_table_violations
    return sample_table_violations(_samples(spark, root))


def _audit(spark: SparkSession, root: str) -> DataFrame:
    from plaguecast.plans.audit import audit_season_labels as audit
    return audit(_samples(spark, root), read_table(spark, root, "enso_outlook"),
                 read_table(spark, root, "enso_monthly"),
                 read_table(spark, root, "lot_climate_pentads"),
                 read_table(spark, root, "lot_production"),
                 slim_shape_snapshot(read_table(spark, root, "lot_shapes")))


def source_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Climate, production and shape coverage flags of every audited lot-year."""
    from plaguecast.plans.audit import audit_spine_base, source_coverage as coverage
    return coverage(audit_spine_base(_samples(spark, root)),
                    read_table(spark, root, "lot_climate_pentads"),
                    read_table(spark, root, "lot_production"),
                    slim_shape_snapshot(read_table(spark, root, "lot_shapes")))


def audit_season_labels(spark: SparkSession, root: str) -> DataFrame:
    """Write the label audit with its reports and slices; return the audit rows."""
    from plaguecast.plans.audit import write_label_audit
    from plaguecast.session import new_work_path
    return write_label_audit(_audit(spark, root), new_work_path(spark, "label-audit"))


def label_report_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Per target year label and coverage report of the audit."""
    from plaguecast.plans.audit import label_report_by_year as report
    return report(_audit(spark, root))


def label_report_overall(spark: SparkSession, root: str) -> DataFrame:
    """One-record summary of the label audit."""
    from plaguecast.plans.audit import label_report_overall as report
    return report(_audit(spark, root))


def label_audit_slices(spark: SparkSession, root: str) -> DataFrame:
    """Audited lot-years needing review, by slice."""
    from plaguecast.plans.audit import label_audit_slices as slices
    return slices(_audit(spark, root))


def profile_source_tables(spark: SparkSession, root: str) -> DataFrame:
    """Columns, rows, date range and lot-key profile of every source table."""
    from plaguecast.plans.profile import profile_tables
    from plaguecast.sources.tables import SOURCE_TABLES
    return profile_tables({t: read_table(spark, root, t) for t in SOURCE_TABLES})


def sample_lot_keys(spark: SparkSession, root: str) -> DataFrame:
    """First twenty distinct lot keys of the field samples, alone and with the farm code."""
    from plaguecast.plans.profile import sample_lot_keys as keys
    return keys(_samples(spark, root))


def sample_eligibility_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Sample counts at each eligibility step with the date range."""
    from plaguecast.plans.profile import eligibility_funnel
    return eligibility_funnel(_samples(spark, root))


def mill_lot_counts(spark: SparkSession, root: str) -> DataFrame:
    """Samples, distinct lot codes and farms per mill."""
    from plaguecast.plans.profile import mill_lot_counts as counts
    return counts(_samples(spark, root))


def approx_mill_lot_counts(spark: SparkSession, root: str) -> DataFrame:
    """Sketch-based distinct lots and farms per mill."""
    from plaguecast.plans.profile import approx_mill_lot_counts as counts
    return counts(_samples(spark, root))


def lot_key_overlap(spark: SparkSession, root: str) -> DataFrame:
    """How field-sample lot keys match the climate, production and shape keys."""
    from plaguecast.plans.profile import SAMPLE_KEY_PAIRS, lot_key_overlap as overlap
    others = {t: read_table(spark, root, t)
              for t in ("lot_production", "lot_climate_pentads", "lot_shapes")}
    return overlap(_samples(spark, root), others, SAMPLE_KEY_PAIRS)


# ------------------------------------------------------------ loading

def load_field_samples(spark: SparkSession, root: str) -> DataFrame:
    """Append the delivered batch whole, or not at all; return its violations.

    The source tables stay as they are: an accepted batch becomes a new part of the sample
    table under the shared folder, with a report on the table's size beside it.  Later
    deliveries are checked against the parts as well.
    """
    import json
    from plaguecast.session import path_exists, write_text
    from plaguecast.sources.field_samples import VIOLATION_COLUMNS, load_batch
    from plaguecast.sources.publish import read_appended
    work = _table_folder(spark, root, "loaded-samples")
    loaded = _samples(spark, root)
    if path_exists(spark, f"{work}/samples"):
        loaded = loaded.unionByName(read_appended(spark, f"{work}/samples", loaded.schema))
    violations, report = load_batch(spark, read_table(spark, root, "pest_sample_batch"),
                                    f"{work}/samples", loaded)
    if violations is not None:
        return violations
    write_text(spark, f"{work}/report.json", json.dumps(report))
    return spark.createDataFrame([], ", ".join(f"{c} string" for c in VIOLATION_COLUMNS))


# ------------------------------------------------------------ metrics of saved holdout scores

def _scores(spark: SparkSession, root: str) -> DataFrame:
    from plaguecast.plans.metrics import holdout_scores
    return holdout_scores(read_table(spark, root, "saved_scores"))


def threshold_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Precision, recall, F1, F2, accuracy and alert rate of saved scores at 0.5."""
    from plaguecast.plans.metrics import threshold_metrics as metrics
    return metrics(_scores(spark, root), 0.5)


def probability_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Average precision, ROC AUC and Brier score of saved scores."""
    from plaguecast.plans.metrics import probability_metrics as metrics
    return metrics(_scores(spark, root))


def fold_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Full metric set per walk-forward fold of saved scores."""
    from plaguecast.plans.metrics import fold_metrics as metrics
    return metrics(_scores(spark, root))


def fold_summary(spark: SparkSession, root: str) -> DataFrame:
    """Mean, population std and objective of each fold metric."""
    from plaguecast.plans.metrics import fold_metrics as metrics, fold_summary as summary
    return summary(metrics(_scores(spark, root)))


def postprocessing_roles(spark: SparkSession, root: str) -> DataFrame:
    """Calibration and threshold-selection roles of saved scores (sigmoid method)."""
    from plaguecast.plans.postprocess import postprocessing_roles as roles
    return roles(_scores(spark, root), "sigmoid")


def calibrate_sigmoid(spark: SparkSession, root: str) -> DataFrame:
    """Sigmoid calibrator fitted on the calibration periods of saved scores."""
    from plaguecast.plans.postprocess import (ROLE_CALIBRATION, fit_sigmoid, role_column,
                                              time_split)
    scores = _scores(spark, root)
    fit_rows = scores.where(role_column(time_split(scores, "sigmoid")) == ROLE_CALIBRATION)
    cal = fit_sigmoid(fit_rows)
    return spark.createDataFrame([(cal.slope, cal.intercept, cal.rows)],
                                 "slope double, intercept double, rows bigint")


def calibrate_isotonic(spark: SparkSession, root: str) -> DataFrame:
    """Isotonic calibrator fitted on the calibration periods, applied to every distinct score."""
    from plaguecast.plans.postprocess import (ROLE_CALIBRATION, fit_isotonic, isotonic_mapping,
                                              role_column, time_split)
    scores = _scores(spark, root)
    fit_rows = scores.where(role_column(time_split(scores, "isotonic")) == ROLE_CALIBRATION)
    return isotonic_mapping(fit_isotonic(fit_rows), scores)


def _selection_rows(spark: SparkSession, root: str) -> DataFrame:
    from plaguecast.plans.postprocess import time_split
    scores = _scores(spark, root)
    split = time_split(scores, "none")
    from pyspark.sql import functions as F
    return scores.where(F.col("target_rainy_year") == F.lit(split.threshold_period))


def threshold_sweep(spark: SparkSession, root: str) -> DataFrame:
    """Threshold metrics over the grid and every distinct score of the selection period."""
    from plaguecast.plans.postprocess import threshold_sweep as sweep
    return sweep(_selection_rows(spark, root))


def choose_threshold(spark: SparkSession, root: str) -> DataFrame:
    """Threshold chosen by each strategy on the selection period's sweep."""
    from plaguecast.plans.postprocess import chosen_thresholds, threshold_sweep as sweep
    return chosen_thresholds(sweep(_selection_rows(spark, root)))


def postprocess_holdout_scores(spark: SparkSession, root: str) -> DataFrame:
    """Saved scores calibrated (sigmoid) and classified at the recall-constrained threshold."""
    from plaguecast.plans.postprocess import postprocess_scores, write_postprocessing
    from plaguecast.session import new_work_path
    work = new_work_path(spark, "postprocessing")
    result = postprocess_scores(_scores(spark, root), "sigmoid", "recall_constraint")
    write_postprocessing(result, "recall_constraint", work)
    return spark.read.parquet(f"{work}/postprocessed_predictions")


# ------------------------------------------------------------ the training dataset

def dataset_fingerprint(spark: SparkSession, root: str) -> DataFrame:
    """Order-independent content digest of the written training dataset, as in its manifest."""
    d = _dataset_manifest(spark, root)["fingerprint"]
    return spark.createDataFrame([(d["rows"], d["columns"], d["content_digest"])],
                                 "rows bigint, columns int, content_digest string")


def dataset_summary(spark: SparkSession, root: str) -> DataFrame:
    """Manifest summary of the training dataset."""
    from plaguecast.sources.datasets import dataset_summary as summary
    return summary(_stored_dataset(spark, root))


def read_training_dataset(spark: SparkSession, root: str) -> DataFrame:
    """The written training dataset, read back from its folder of Parquet parts."""
    return _stored_dataset(spark, root).select(
        "record_id", "lot_key", "target_rainy_year", "target")


def feature_roles(spark: SparkSession, root: str) -> DataFrame:
    """Training role of every dataset column under the standard run settings."""
    from plaguecast.plans.training_data import roles_table
    from plaguecast.recipe import RunSettings
    return roles_table(_stored_dataset(spark, root), RunSettings())


def validate_dataset(spark: SparkSession, root: str) -> DataFrame:
    """Ordered validation checks of the training dataset."""
    from plaguecast.plans.training_data import validation_report
    from plaguecast.recipe import RunSettings
    return validation_report(_stored_dataset(spark, root), RunSettings())


def _categoricals(spark: SparkSession, root: str) -> tuple[DataFrame, tuple[str, ...]]:
    from plaguecast.recipe import CATEGORICAL_FEATURES
    return _stored_dataset(spark, root), CATEGORICAL_FEATURES


def category_normalization(spark: SparkSession, root: str) -> DataFrame:
    """Normalized code of every distinct categorical value of the dataset."""
    from plaguecast.plans.categorical import category_normalization as normalization
    return normalization(*_categoricals(spark, root))


def categorical_summary(spark: SparkSession, root: str) -> DataFrame:
    """Missing values, cardinality, rare levels and top value per categorical feature."""
    from plaguecast.plans.categorical import categorical_summary as summary
    return summary(*_categoricals(spark, root))


def categorical_qa_report(spark: SparkSession, root: str) -> DataFrame:
    """Write all categorical reports; return the summary, largest cardinality first."""
    from plaguecast.plans.categorical import write_categorical_reports
    from plaguecast.session import new_work_path
    return write_categorical_reports(*_categoricals(spark, root), new_work_path(spark, "categorical"))


def rare_levels(spark: SparkSession, root: str) -> DataFrame:
    """Non-null categorical levels seen at most five times."""
    from plaguecast.plans.categorical import rare_levels as rare
    return rare(*_categoricals(spark, root))


def top_values(spark: SparkSession, root: str) -> DataFrame:
    """The 25 commonest values of each categorical feature."""
    from plaguecast.plans.categorical import top_values as top
    return top(*_categoricals(spark, root))


def normalization_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Categorical codes reached by several spellings."""
    from plaguecast.plans.categorical import normalization_collisions as collisions
    return collisions(*_categoricals(spark, root))


def categorical_drift(spark: SparkSession, root: str) -> DataFrame:
    """Rows, missing values and cardinality per categorical feature and target year."""
    from plaguecast.plans.categorical import categorical_drift as drift
    return drift(*_categoricals(spark, root))


def _diagnostic(name: str):
    def run(spark: SparkSession, root: str) -> DataFrame:
        from plaguecast.plans import diagnostics, training_data
        from plaguecast.recipe import RunSettings
        fn = getattr(diagnostics, name, None) or getattr(training_data, name)
        return fn(_stored_dataset(spark, root), RunSettings())
    return run


def feature_missingness(spark: SparkSession, root: str) -> DataFrame:
    """Missing values of every feature on the training periods."""
    return _diagnostic("feature_missingness")(spark, root)


def class_balance(spark: SparkSession, root: str) -> DataFrame:
    """Rows, positives and positive rate per training period."""
    return _diagnostic("class_balance")(spark, root)


def categorical_cardinality(spark: SparkSession, root: str) -> DataFrame:
    """Level counts of each categorical feature on the training periods."""
    return _diagnostic("categorical_cardinality")(spark, root)


def numeric_distributions(spark: SparkSession, root: str) -> DataFrame:
    """Exact distribution summary of each numeric feature on the training periods."""
    return _diagnostic("numeric_distributions")(spark, root)


def feature_drift(spark: SparkSession, root: str) -> DataFrame:
    """Drift of every model feature from the training years to each evaluation year."""
    from plaguecast.plans.drift import feature_drift as drift
    return drift(_stored_dataset(spark, root), _settings())


def approx_numeric_distributions(spark: SparkSession, root: str) -> DataFrame:
    """Distribution summary with approximate percentiles."""
    from plaguecast.plans.diagnostics import numeric_distributions as dist
    from plaguecast.recipe import RunSettings
    return dist(_stored_dataset(spark, root), RunSettings(), approximate=True)


def walk_forward_folds(spark: SparkSession, root: str) -> DataFrame:
    """Expanding-window folds over the training periods with row counts."""
    return _diagnostic("walk_forward_folds")(spark, root)


def fold_diagnostics(spark: SparkSession, root: str) -> DataFrame:
    """Rows, positives and class viability per fold side."""
    return _diagnostic("fold_diagnostics")(spark, root)


def class_weights(spark: SparkSession, root: str) -> DataFrame:
    """Balanced class weights of every fold fit and the final fit."""
    return _diagnostic("class_weights")(spark, root)


def category_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    """Shared categorical vocabulary of every fit."""
    return _diagnostic("category_vocabulary")(spark, root)


# ------------------------------------------------------------ learning

def _settings():
    from plaguecast.recipe import RunSettings
    return RunSettings()


def _final_model(spark: SparkSession, root: str) -> tuple[DataFrame, str]:
    """The training dataset and the path of its final model in the shared model registry."""
    from plaguecast.plans.learn import final_bundle
    from plaguecast.session import shared_dir
    ds = _stored_dataset(spark, root)
    return ds, final_bundle(spark, ds, _settings(), f"{shared_dir(spark)}/model-registry")


def _evaluation_scores(spark: SparkSession, root: str) -> DataFrame:
    from pyspark.sql import functions as F
    from plaguecast.plans.learn import score_with_bundle as score
    from plaguecast.plans.training_data import period_text
    settings = _settings()
    if not settings.evaluation_periods:
        # Without evaluation periods nothing is fitted, saved or returned.
        return spark.createDataFrame(
            [], "record_id string, target_rainy_year int, predicted_probability_raw double, "
                "predicted_probability double, predicted_class int, actual_target int")
    ds, path = _final_model(spark, root)
    evaluation = ds.where(period_text(settings).isin(*settings.evaluation_periods))
    return score(spark, path, evaluation).join(
        evaluation.select("record_id", F.col("target").cast("int").alias("actual_target")),
        "record_id")


def fit_boosted_trees(spark: SparkSession, root: str) -> DataFrame:
    """Boosted trees fitted on all training periods, scoring the evaluation periods."""
    return _evaluation_scores(spark, root).select(
        "record_id", "target_rainy_year", "actual_target",
        "predicted_probability_raw").withColumnRenamed("predicted_probability_raw",
                                                        "predicted_probability")


def early_stopped_fit(spark: SparkSession, root: str) -> DataFrame:
    """Boosted trees fitted on the training periods before the last one, stopped early on the
    last training period, scoring the evaluation periods with the best round."""
    from pyspark.sql import functions as F
    from plaguecast.plans.learn import BoosterParams, fit_model, predict
    from plaguecast.plans.training_data import period_text, resolve_roles
    settings = _settings()
    ds = _stored_dataset(spark, root)
    roles = resolve_roles(ds.schema, settings)
    fit = ds.where(period_text(settings).isin(*settings.train_periods[:-1]))
    stop = ds.where(period_text(settings) == settings.train_periods[-1])
    scored = ds.where(period_text(settings).isin(*settings.evaluation_periods))
    model = fit_model(fit, stop.unionByName(scored), roles, settings,
                      BoosterParams.from_settings(settings), early_stopping_rows=stop)
    return predict(model, scored, ["record_id", "target_rainy_year", "target"]).select(
        "record_id", F.col("target_rainy_year").cast("int").alias("target_rainy_year"),
        F.col("target").cast("int").alias("actual_target"), "predicted_probability",
        F.lit(model.rounds).alias("best_round"))


def cross_validated_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Walk-forward out-of-fold predictions with early stopping per fold."""
    from plaguecast.plans.learn import cross_validated_predictions as oof, oof_fold_metrics
    from plaguecast.session import new_work_path
    work = new_work_path(spark, "out-of-fold")
    oof(_stored_dataset(spark, root), _settings()).write.parquet(f"{work}/predictions")
    predictions = spark.read.parquet(f"{work}/predictions")
    oof_fold_metrics(predictions).write.parquet(f"{work}/fold_metrics")
    return predictions


def final_fit_and_evaluate(spark: SparkSession, root: str) -> DataFrame:
    """Refit on all training periods (all rounds kept), save the model bundle and score the
    evaluation periods with its calibrator (none by default) and fixed threshold."""
    from plaguecast.plans.metrics import classification_metrics
    from plaguecast.session import new_work_path
    scores = _evaluation_scores(spark, root).select(
        "record_id", "target_rainy_year", "actual_target", "predicted_probability_raw",
        "predicted_probability", "predicted_class")
    if not _settings().evaluation_periods:
        return scores
    work = new_work_path(spark, "evaluation")
    scores.write.parquet(f"{work}/predictions")
    scores = spark.read.parquet(f"{work}/predictions")
    classification_metrics(scores, (), _settings().fixed_threshold, "predicted_probability",
                           "actual_target").write.parquet(f"{work}/metrics")
    return scores


def score_with_bundle(spark: SparkSession, root: str) -> DataFrame:
    """Every dataset row scored with the saved model bundle."""
    from plaguecast.plans.learn import score_with_bundle as score
    ds, path = _final_model(spark, root)
    return score(spark, path, ds)


# ------------------------------------------------------------ streaming

def _accepted_samples(spark: SparkSession, root: str, work: str) -> DataFrame:
    """Typed samples that the streaming ingestion accepts from the delivery, kept under ``work``."""
    from plaguecast.sources.tables import table_path
    from plaguecast.streaming.field_samples import accepted_rows, run_ingestion
    loaded = _samples(spark, root)
    batch_schema = read_table(spark, root, "pest_sample_batch").schema
    query = run_ingestion(spark, table_path(root, "pest_sample_batch"), batch_schema, loaded,
                          f"{work}/samples", f"{work}/quarantine", f"{work}/checkpoint")
    query.awaitTermination()
    return accepted_rows(spark, f"{work}/samples", loaded.schema)


def stream_field_samples(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the delivery accepted by the streaming ingestion (run to completion)."""
    from pyspark.sql import functions as F
    from plaguecast.session import new_work_path
    return _accepted_samples(spark, root, new_work_path(spark, "sample-stream")).select(
        F.trim("record_id").alias("record_id"), "source_file", "source_sheet",
        F.col("source_row").cast("int").alias("source_row"))


def stream_label_spine(spark: SparkSession, root: str) -> DataFrame:
    """The label spine maintained by the streaming aggregation after all samples arrived."""
    from plaguecast.session import new_work_path
    from plaguecast.sources.tables import table_path
    from plaguecast.streaming.spine import latest_spine, run_spine_stream
    schema = _samples(spark, root).schema
    work = new_work_path(spark, "spine-stream")
    query = run_spine_stream(spark, table_path(root, "pest_samples"), schema,
                             f"{work}/spine", f"{work}/checkpoint")
    query.awaitTermination()
    out = latest_spine(spark, f"{work}/spine")
    return out if out is not None else spine_plan.label_spine(_samples(spark, root).limit(0))


def spearman_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Pairwise-complete Spearman correlations of the numeric training features."""
    return _diagnostic("spearman_matrix")(spark, root)


# ------------------------------------------------------------ training stages

def training_diagnostics_stage(spark: SparkSession, root: str) -> DataFrame:
    """Run the diagnostics stage; reports go under the shared folder, one row per report."""
    from plaguecast.plans.stages import diagnostics_stage
    from plaguecast.session import new_work_path
    return diagnostics_stage(_stored_dataset(spark, root), _settings(),
                             new_work_path(spark, "diagnostics"))


def _trained(spark: SparkSession, root: str, settings, label: str):
    from plaguecast.plans.stages import train
    from plaguecast.session import new_work_path, shared_dir
    return train(spark, _stored_dataset(spark, root), settings, new_work_path(spark, label),
                 registry=f"{shared_dir(spark)}/model-registry")


def train_baseline_model(spark: SparkSession, root: str) -> DataFrame:
    """Train with the standard settings; returns out-of-fold and evaluation metric rows."""
    return _trained(spark, root, _settings(), "baseline").metrics


def train_calibrated_model(spark: SparkSession, root: str) -> DataFrame:
    """Train for the recall goal: isotonic calibration, and the threshold that keeps a recall of
    0.85 on the last validation period; returns every validation and evaluation row scored."""
    from dataclasses import replace
    settings = replace(_settings(), calibration_method="isotonic", threshold_strategy="recall_constraint")
    return _trained(spark, root, settings, "calibrated").predictions.select(
        "record_id", "target_rainy_year", "actual_target", "postprocessing_role", "predicted_probability_raw",
        "predicted_probability", "predicted_class")


def search_hyperparameters(spark: SparkSession, root: str) -> DataFrame:
    """Seeded hyperparameter trials of walk-forward cross-validation."""
    from plaguecast.plans.learn import search_hyperparameters as search
    return search(_stored_dataset(spark, root), _settings())


def tune_and_train_model(spark: SparkSession, root: str) -> DataFrame:
    """Run the search stage: the search, then the baseline stage with the best parameters."""
    from plaguecast.plans.stages import search_stage
    from plaguecast.session import new_work_path
    return search_stage(spark, _stored_dataset(spark, root), _settings(),
                        new_work_path(spark, "search"))


def _evaluation_rows(ds: DataFrame) -> DataFrame:
    from plaguecast.plans.training_data import period_text
    settings = _settings()
    return ds.where(period_text(settings).isin(*settings.evaluation_periods))


def shap_importance(spark: SparkSession, root: str) -> DataFrame:
    """Mean absolute SHAP value per feature of the final model, on a seeded sample of at
    most 1,000 evaluation rows, in descending order."""
    from plaguecast.plans.explain import bundle_importance
    ds, path = _final_model(spark, root)
    return bundle_importance(spark, path, _evaluation_rows(ds), _settings())


def lot_alerts_by_mill(spark: SparkSession, root: str) -> DataFrame:
    """The January alert report: per mill and evaluation year, lots scored by the saved model,
    alerts raised at its threshold, and the mean calibrated infestation probability.

    Years that the model was fitted on are left out, as their scores flatter it."""
    from plaguecast.plans.learn import alert_report, score_with_bundle as score
    ds, path = _final_model(spark, root)
    rows = _evaluation_rows(ds)
    return alert_report(score(spark, path, rows), rows)


def score_next_season(spark: SparkSession, root: str) -> DataFrame:
    """Risk scores for the season after the last evaluation period: every known lot's
    features as of 31 January of that year, scored with the saved final model."""
    from plaguecast.plans.dataset import prediction_frame
    from plaguecast.plans.learn import score_with_bundle as score
    settings = _settings()
    year = max(int(p) for p in settings.train_periods + settings.evaluation_periods) + 1
    _, path = _final_model(spark, root)
    frame = prediction_frame(inputs_from_tables(spark, root), year)
    return score(spark, path, frame).join(frame.select("record_id", "lot_key"), "record_id")
