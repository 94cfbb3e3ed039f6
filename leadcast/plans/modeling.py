"""Model jobs: splits, tree-count selection, fitting, scoring, importance, evaluation and the daily scoring run.

Training jobs save each model under the store root. Scoring jobs never train: they load the
model at a given path, or else the newest one trained on the same tables, and fail without one.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import json
import uuid
from dataclasses import asdict, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadcast.functions.columns import DateLike, as_date, tier
from leadcast.model import propensity
from leadcast.model.propensity import PropensityConfig, PropensityModel
from leadcast.model.splits import stratified_folds, stratified_split
from leadcast.operators import behavior, mart, metrics, staging
from leadcast.plans import training
from leadcast.plans.warehouse import CALL_LIST_CLUSTER, RETENTION_DAYS, read_call_list
from leadcast.session import fresh_store, materialize, prepare_session, store_root
from leadcast.sources import store
from leadcast.sources.cutoffs import publish_cutoffs
from leadcast.sources.tables import Tables

DEFAULT_REFERENCE_DATE = _dt.date(2024, 6, 30)
#: Model version written into exported prediction documents.
MODEL_VERSION_PREFIX = "leadcast-gbt"

#: Stored layout of exported prediction documents.
EXPORT_SCHEMA = T.StructType([T.StructField("prediction", T.StringType()), T.StructField("score_date", T.DateType())])

_COMPLETE = "_model_complete"


def _training_matrix(spark: SparkSession, tables_dir: str, as_of: DateLike):
    return training.build_training_matrix(spark, Tables(spark, tables_dir), as_of)


def _models_folder(spark: SparkSession, tables_dir: str) -> str:
    """Where the models trained on the tables of one folder are kept."""
    key = hashlib.sha256(tables_dir.rstrip("/").encode()).hexdigest()[:20]
    return f"{store_root(spark)}/propensity_models/{key}"


def _latest_complete(spark: SparkSession, folder: str) -> str | None:
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(folder)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return None
    done = [(st.getModificationTime(), st.getPath().toString()) for st in fs.listStatus(root)
            if st.isDirectory() and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), _COMPLETE))]
    return max(done)[1] if done else None


def _save_complete(spark: SparkSession, model: PropensityModel, path: str) -> None:
    model.save(spark, path)
    jvm = spark.sparkContext._jvm
    marker = jvm.org.apache.hadoop.fs.Path(f"{path}/{_COMPLETE}")
    marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(marker, True).close()


def train_model(spark: SparkSession, tables_dir: str, as_of: DateLike = DEFAULT_REFERENCE_DATE,
                config: PropensityConfig = PropensityConfig()) -> tuple[PropensityModel, str]:
    """Fit a model and save it, which makes it the current one of these tables; returns it with its path.

    Every model gets a folder of its own, so nothing saved is ever overwritten.
    """
    matrix, vocab = _training_matrix(spark, tables_dir, as_of)
    model = propensity.fit(matrix, vocab, config)
    path = f"{_models_folder(spark, tables_dir)}/{uuid.uuid4().hex[:12]}"
    _save_complete(spark, model, path)
    return model, path


def current_model_path(spark: SparkSession, tables_dir: str) -> str:
    """The newest complete model trained on these tables, whichever application saved it."""
    path = _latest_complete(spark, _models_folder(spark, tables_dir))
    if path is None:
        raise FileNotFoundError(f"no saved model for {tables_dir}: train one first, or name a model path")
    return path


def _saved_model(spark: SparkSession, tables_dir: str, model_path: str | None) -> PropensityModel:
    return PropensityModel.load(spark, model_path or current_model_path(spark, tables_dir))


# ---------------------------------------------------------------- splits and selection

def stratified_split_job(spark: SparkSession, tables_dir: str, as_of: DateLike = DEFAULT_REFERENCE_DATE,
                         seed: int = 42, test_share: float = 0.2) -> DataFrame:
    """Seeded stratified 80/20 split of the training matrix: lead_id, converted, in_test."""
    prepare_session(spark)
    matrix, _ = _training_matrix(spark, tables_dir, as_of)
    return stratified_split(matrix.select("lead_id", "converted"), "converted", seed, test_share)


def calibration_folds_job(spark: SparkSession, tables_dir: str, as_of: DateLike = DEFAULT_REFERENCE_DATE,
                          k: int = 5, seed: int = 42) -> DataFrame:
    """Five stratified calibration folds of the training rows: lead_id, converted, fold."""
    prepare_session(spark)
    matrix, _ = _training_matrix(spark, tables_dir, as_of)
    return stratified_folds(matrix.select("lead_id", "converted"), k, "converted", seed)


def select_boosting_rounds(spark: SparkSession, tables_dir: str, as_of: DateLike = DEFAULT_REFERENCE_DATE,
                           config: PropensityConfig = PropensityConfig()) -> DataFrame:
    """Validation average precision per boosting round, and the round early stopping selects."""
    prepare_session(spark)
    n_trees, curve = propensity.choose_rounds(*_training_matrix(spark, tables_dir, as_of), config)
    rows = [(k, v, k == n_trees) for k, v in enumerate(curve, 1)]
    return spark.createDataFrame(rows, "boosting_round int, validation_aucpr double, selected boolean")


# ---------------------------------------------------------------- fit and score

def fit_propensity_model(spark: SparkSession, tables_dir: str, as_of: DateLike = DEFAULT_REFERENCE_DATE,
                         config: PropensityConfig = PropensityConfig()) -> DataFrame:
    """Train and calibrate the model, save it, and return its in-sample capture thresholds."""
    prepare_session(spark)
    model, _ = train_model(spark, tables_dir, as_of, config)
    return spark.createDataFrame([tuple(float(model.thresholds[c]) for c in metrics.THRESHOLD_COLUMNS)],
                                 ", ".join(f"{c} double" for c in metrics.THRESHOLD_COLUMNS))


def score_leads(spark: SparkSession, tables: Tables, model: PropensityModel, as_of: DateLike) -> DataFrame:
    """Calibrated probability of each active lead of ``as_of`` from the day's scoring matrix."""
    matrix = training.build_scoring_matrix(spark, tables, model.vocabulary, as_of)
    return model.predict(matrix)


def tier_scores(scores: DataFrame, thresholds: dict, as_of: DateLike) -> DataFrame:
    """Scores rounded to 6 places (half to even), tiered on the unrounded score by the model's cut-offs."""
    return scores.select("lead_id", F.bround("propensity_score", 6).alias("propensity_score"),
                         tier(F.col("propensity_score"), thresholds["t50"], thresholds["t90"]).alias("lead_tier"),
                         F.lit(as_date(as_of)).alias("score_date"))


def predict_propensity(spark: SparkSession, tables_dir: str, as_of: DateLike = DEFAULT_REFERENCE_DATE,
                       model_path: str | None = None) -> DataFrame:
    """Calibrated conversion probability for each lead of the day's scoring matrix, from the saved model."""
    prepare_session(spark)
    model = _saved_model(spark, tables_dir, model_path)
    return score_leads(spark, Tables(spark, tables_dir), model, as_of)


def score_and_tier(spark: SparkSession, tables_dir: str, as_of: DateLike = DEFAULT_REFERENCE_DATE,
                   model_path: str | None = None) -> DataFrame:
    """Score the day's active leads and tier them with the model's own capture thresholds."""
    prepare_session(spark)
    model = _saved_model(spark, tables_dir, model_path)
    return tier_scores(score_leads(spark, Tables(spark, tables_dir), model, as_of), model.thresholds, as_of)


def feature_importance(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """The model's features ranked by normalised gain importance, averaged over the calibration folds."""
    prepare_session(spark)
    model = _saved_model(spark, tables_dir, model_path)
    return model.feature_importance(spark)


def _evaluate(model: PropensityModel, labelled: DataFrame) -> DataFrame:
    label = model.config.label_col
    scored = model.predict(labelled, ["lead_id", label]).select(
        F.col("propensity_score").alias("score"), F.col(label).alias("label"))
    result = metrics.evaluate(scored).select("n_rows", *metrics.METRIC_COLUMNS)
    return labelled.sparkSession.createDataFrame([result.first()], result.schema)


def evaluate_saved_model(spark: SparkSession, labelled: DataFrame, model_path: str) -> DataFrame:
    """Metrics of a saved model on a labelled feature table with the training matrix's columns. Never trains."""
    prepare_session(spark)
    return _evaluate(PropensityModel.load(spark, model_path), labelled)


def holdout_evaluation(spark: SparkSession, tables_dir: str, as_of: DateLike = DEFAULT_REFERENCE_DATE,
                       config: PropensityConfig = PropensityConfig()) -> DataFrame:
    """Fit on the 80% side of the stratified split; AUROC, average precision, base rate and lift on the 20%.

    The tree count is chosen within the 80% too, so the metrics come from rows that no choice has seen.
    """
    prepare_session(spark)
    matrix, vocab = _training_matrix(spark, tables_dir, as_of)
    split = materialize(stratified_split(matrix, config.label_col, config.seed, config.test_share))
    model = propensity.fit(split.where(~F.col("in_test")).drop("in_test"), vocab, config)
    return _evaluate(model, split.where(F.col("in_test")).drop("in_test"))


def model_save_load_roundtrip(spark: SparkSession, tables_dir: str, as_of: DateLike = DEFAULT_REFERENCE_DATE,
                              config: PropensityConfig = PropensityConfig()) -> DataFrame:
    """Fit and score, save the model, load it in a new session and score again: the two must agree."""
    prepare_session(spark)
    matrix, vocab = _training_matrix(spark, tables_dir, as_of)
    model = propensity.fit(matrix, vocab, config)
    before = score_leads(spark, Tables(spark, tables_dir), model, as_of)
    path = fresh_store(spark, "propensity_model_copy")
    model.save(spark, path)
    fresh = spark.newSession()
    prepare_session(fresh)
    loaded = PropensityModel.load(fresh, path)
    if loaded.config != model.config or loaded.layout.entries != model.layout.entries or \
            loaded.vocabulary.values != model.vocabulary.values or loaded.thresholds != model.thresholds:
        raise AssertionError("loaded model metadata differs from the saved model")
    after = score_leads(fresh, Tables(fresh, tables_dir), loaded, as_of)
    before_rows = before.withColumnRenamed("propensity_score", "score_before")
    after_rows = after.withColumnRenamed("propensity_score", "score_after")
    return before_rows.join(after_rows, "lead_id", "inner").select("lead_id", "score_before", "score_after")


def explain_lead_scores(spark: SparkSession, tables_dir: str, as_of: DateLike = DEFAULT_REFERENCE_DATE,
                        model_path: str | None = None, reasons: int = 3) -> DataFrame:
    """How much every feature raised or lowered each active lead's score, and the strongest reasons for it.

    Reasons are the features that raised it most, ties by name.
    """
    prepare_session(spark)
    model = _saved_model(spark, tables_dir, model_path)
    explained = model.explain(training.build_scoring_matrix(spark, Tables(spark, tables_dir), model.vocabulary, as_of))
    names = F.array(*[F.lit(n) for n in model.layout.names])
    raised = F.filter(F.zip_with("contributions", names, lambda c, name: F.struct((-c).alias("lowered"), name.alias("name"))),
                      lambda r: r["lowered"] < 0)
    top = F.transform(F.slice(F.array_sort(raised), 1, reasons), lambda r: r["name"])
    return explained.select("lead_id", "base_margin", "margin", F.map_from_arrays(names, "contributions").alias("contributions"),
                            top.alias("top_reasons"))


# ---------------------------------------------------------------- settings

#: Settings tried by default: shallow or deep trees, with converters weighted as they are or up.
TUNING_SETTINGS = tuple(PropensityConfig(max_depth=depth, scale_pos_weight=weight) for depth in (3, 6) for weight in (1.0, 24.0))


def tune_model_settings(spark: SparkSession, tables_dir: str, as_of: DateLike = DEFAULT_REFERENCE_DATE,
                        settings: tuple[PropensityConfig, ...] = TUNING_SETTINGS, settings_path: str | None = None) -> DataFrame:
    """Try settings on one stratified split and save those that rank its converters best for the next training.

    Ties go to fewer trees, then to shallower ones, then to the lower weight of converters.
    """
    prepare_session(spark)
    found = propensity.compare_settings(*_training_matrix(spark, tables_dir, as_of), list(settings))
    rows = [(c.max_depth, float(c.scale_pos_weight), n, float(v)) for c, (n, v) in zip(settings, found)]
    best = min(range(len(rows)), key=lambda i: (-rows[i][3], rows[i][2], rows[i][0], rows[i][1]))
    chosen = spark.createDataFrame([(json.dumps(asdict(settings[best])),)], "value string")
    chosen.coalesce(1).write.mode("overwrite").text(settings_path or fresh_store(spark, "model_settings"))
    return spark.createDataFrame([(*r, i == best) for i, r in enumerate(rows)],
                                 "max_depth int, pos_weight double, n_trees int, aucpr double, chosen boolean")


def saved_settings(spark: SparkSession, settings_path: str) -> PropensityConfig:
    """The settings that :func:`tune_model_settings` saved, to train with."""
    return PropensityConfig.of(json.loads(spark.read.text(settings_path).first()[0]))


# ---------------------------------------------------------------- retraining and other targets

#: Retraining weighs converters up by about the ratio of other leads to them.
RETRAINING_CONFIG = PropensityConfig(scale_pos_weight=24.0)


def model_retraining_run(spark: SparkSession, tables_dir: str, model_path: str,
                         as_of: DateLike = DEFAULT_REFERENCE_DATE, config: PropensityConfig = RETRAINING_CONFIG,
                         cutoffs_table: str | None = None) -> DataFrame:
    """Train a new model beside the current one, and score the day's active leads with both.

    The new model's capture cut-offs become the current version in ``cutoffs_table``, which staging
    reads. Fails before training if ``model_path`` holds no model; the model there stays as it is.
    """
    prepare_session(spark)
    if not store.path_exists(spark, f"{model_path}/metadata"):
        raise FileNotFoundError(f"no saved model in {model_path}")
    current = PropensityModel.load(spark, model_path)
    new = propensity.fit(*_training_matrix(spark, tables_dir, as_of), config)
    path = f"{model_path.rstrip('/').rpartition('/')[0]}/{uuid.uuid4().hex[:12]}"
    _save_complete(spark, new, path)
    publish_cutoffs(spark, cutoffs_table or fresh_store(spark, "tier_cutoffs"), new.thresholds["t50"], new.thresholds["t90"], path)
    tables, scores = Tables(spark, tables_dir), []
    for name, model in (("current", current), ("new", new)):
        score = F.col("propensity_score")
        scores.append(score_leads(spark, tables, model, as_of).select(
            "lead_id", score.alias(f"{name}_score"),
            tier(score, model.thresholds["t50"], model.thresholds["t90"]).alias(f"{name}_tier")))
    return scores[0].join(scores[1], "lead_id")


def cross_sell_propensity(spark: SparkSession, tables_dir: str, product: str = "AUTO",
                          as_of: DateLike = DEFAULT_REFERENCE_DATE, label: Column | None = None,
                          dropped: tuple[str, ...] | None = None, model_path: str | None = None,
                          config: PropensityConfig = PropensityConfig()) -> DataFrame:
    """How much each active lead without a product resembles its holders.

    The label is whether a lead holds the product, unless ``label`` (0 or 1, from the training
    matrix) says otherwise. ``dropped`` names columns that are no features, or ``column.key`` for one
    key of a map; by default those that reveal the product. The model is saved with both.
    """
    prepare_session(spark)
    holds = F.coalesce(F.try_element_at("has_product", F.lit(product)) == 1.0, F.lit(False))
    matrix, vocabulary = _training_matrix(spark, tables_dir, as_of)
    columns = ("n_active_products", f"has_product.{product}") if dropped is None else dropped
    model = propensity.fit(matrix.withColumn("cross_sell_label", holds.cast("int") if label is None else label), vocabulary,
                           replace(config, label_col="cross_sell_label", dropped=tuple(columns)))
    _save_complete(spark, model, model_path or fresh_store(spark, "cross_sell_models"))
    leads = training.build_scoring_matrix(spark, Tables(spark, tables_dir), vocabulary, as_of)
    return model.predict(leads.where(~holds)).select("lead_id", F.lit(product).alias("product_code"), "propensity_score")


# ---------------------------------------------------------------- daily scoring run

def export_predictions(scored: DataFrame, path: str, model_version: str | None = None) -> None:
    """Write scores as the JSON documents the staging job reads, one document per row.

    ``scored`` holds lead_id, propensity_score, score_date and (unless ``model_version``
    is given) model_version; the timestamp is midnight UTC of the score date.  Documents
    are stored partitioned by score_date; rerunning a day replaces that day's documents.
    """
    version = F.lit(model_version) if model_version is not None else F.col("model_version")
    doc = F.to_json(F.struct(
        F.col("lead_id"), F.col("propensity_score").alias("score"), version.alias("model_version"),
        F.date_format(F.to_timestamp(F.col("score_date")), "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("score_timestamp")),
        {"ignoreNullFields": "false"})
    store.write_partitions(scored.select(doc.alias("prediction"), "score_date"), path)


def daily_scoring_run(spark: SparkSession, tables_dir: str, as_of: DateLike = DEFAULT_REFERENCE_DATE,
                      model_path: str | None = None, store_dir: str | None = None) -> DataFrame:
    """Score the active leads with the saved model, export the documents, stage them and publish the call list.

    Staging tiers the exported scores with the model's own capture cut-offs. The documents carry the
    scores in full, since a rounded score at a cut-off could change its tier; the call list rounds them.
    """
    prepare_session(spark)
    day = as_date(as_of)
    tables = Tables(spark, tables_dir)
    model = _saved_model(spark, tables_dir, model_path)
    root = store_dir or fresh_store(spark, "daily_scoring_run")
    scores = score_leads(spark, tables, model, day).withColumn("score_date", F.lit(day))
    version = f"{MODEL_VERSION_PREFIX}-{model.n_trees}t"
    export_predictions(scores, f"{root}/propensity_predictions", version)
    exported = store.read_partition(spark, f"{root}/propensity_predictions", EXPORT_SCHEMA, day)
    staged = staging.stage_scores(exported.select("prediction"), day, hot=model.thresholds["t50"],
                                  warm=model.thresholds["t90"])
    staged = staged.withColumn("propensity_score", F.bround("propensity_score", 6))
    behaviour = behavior.feat_behavioral(tables.raw_events, tables.dim_leads, day)
    calls = mart.build_call_list(staged, tables.dim_leads, tables.dim_customers, tables.stg_lead_arguments,
                                 behaviour, day)
    store.write_partitions(calls, f"{root}/mart_lead_scoring", cluster_cols=CALL_LIST_CLUSTER, dates=[day])
    store.purge_before(spark, f"{root}/mart_lead_scoring", day - _dt.timedelta(days=RETENTION_DAYS))
    return read_call_list(spark, f"{root}/mart_lead_scoring", day)
