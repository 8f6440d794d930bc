"""Predict gender and suggest origins from a first name's letters.

Names are keyed by their normalized form (Unicode white space trimmed,
lower-cased, NFC). A fixed pseudo-random fifth of the keys (by hash) is held
out: their rows are never trained on, so predictions for them measure how
well the letters alone generalize.

Training data is aggregated to (key, label, weight) before fitting, so a
popular name contributes one weighted row per label rather than all its
rows. The fitted model (count tables) is written under the shared folder
and read back for scoring, so it can score new names later.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from onomast.functions.common import normalize_token
from onomast.functions.unicode import name_key
from onomast.operators import suffix_model
from onomast.sources.tables import name_clean
from onomast.sources.workspace import fresh_path

HOLDOUT_BUCKETS = 5
GENDER_LABELS = ("f", "m")
SUGGESTIONS = 3
# Smoothing strengths tried for origin suggestions; None means overall label
# shares only (letters ignored). The best on a validation fold is used.
SMOOTHING_GRID = (5.0, 50.0, 500.0, None)


def is_held_out(key) -> F.Column:
    """A deterministic pseudo-random fifth of the keys."""
    return F.pmod(F.xxhash64(F.col(key)), F.lit(HOLDOUT_BUCKETS)) == 0


def is_validation(key) -> F.Column:
    """An independent pseudo-random fifth of the keys, used to choose settings."""
    return F.pmod(F.xxhash64(F.concat(F.col(key), F.lit("#validation"))), F.lit(HOLDOUT_BUCKETS)) == 0


def keyed_names(spark: SparkSession, clean: DataFrame) -> DataFrame:
    """(firstname, key) for every distinct non-null name with a non-empty key, written once.

    The key needs a Python UDF, so it runs on distinct names only and the
    mapping is written as a table in the shared folder for reuse.
    """
    names = clean.select("firstname").where(F.col("firstname").isNotNull()).distinct()
    keyed = names.select("firstname", name_key("firstname").alias("key")).where(F.col("key").isNotNull())
    path = fresh_path(spark, "name-keys")
    keyed.write.parquet(path)
    return spark.read.parquet(path)


def gender_labels(clean: DataFrame) -> DataFrame:
    """(firstname, label, weight): rows with exactly one gender that normalizes to f or m."""
    label = normalize_token(F.col("gender")[0])
    single = clean.where(F.col("firstname").isNotNull() & (F.size("gender") == 1))
    rows = single.select("firstname", label.alias("label"))
    rows = rows.where(F.col("label").isin(*GENDER_LABELS))
    return rows.groupBy("firstname", "label").agg(F.count(F.lit(1)).alias("weight"))


def origin_labels(clean: DataFrame) -> DataFrame:
    """(firstname, label, weight): each row's distinct normalized origin elements."""
    norm = F.array_compact(F.array_distinct(F.transform("origin", normalize_token)))
    rows = clean.where(F.col("firstname").isNotNull()).select("firstname", F.explode(norm).alias("label"))
    return rows.groupBy("firstname", "label").agg(F.count(F.lit(1)).alias("weight"))


def training_rows(labels: DataFrame, names: DataFrame) -> DataFrame:
    keyed = labels.join(names, "firstname").where(~is_held_out("key"))
    return keyed.groupBy("key", "label").agg(F.sum("weight").alias("weight"))


def _fit_and_keep(
    spark: SparkSession, training: DataFrame, label: str, model_dir: str | None = None
) -> tuple[suffix_model.SuffixModel, str]:
    path = model_dir or fresh_path(spark, f"model-{label}")
    suffix_model.fit(training).save(path)
    return suffix_model.SuffixModel.load(spark, path), path


def _gender_predictions(model: suffix_model.SuffixModel, keys: DataFrame) -> DataFrame:
    s1 = suffix_model.with_suffixes(keys).select("s1").distinct()
    candidates = s1.select("s1", F.explode(F.array(*[F.lit(g) for g in GENDER_LABELS])).alias("label"))
    scores = suffix_model.score_suffixes(model, keys, candidates)
    p = suffix_model.label_probability(scores, keys, "f")
    return p.select(
        "key",
        F.col("p").alias("p_female"),
        F.when(F.col("p") >= 0.5, F.lit("f")).otherwise(F.lit("m")).alias("predicted_gender"),
    )


def gender_scores(spark: SparkSession, clean: DataFrame, model_dir: str | None = None) -> DataFrame:
    """Fit on the non-held-out names, keep the model in ``model_dir``, score every distinct name."""
    names = keyed_names(spark, clean)
    model, _ = _fit_and_keep(spark, training_rows(gender_labels(clean), names), "gender", model_dir)
    keys = names.select("key").distinct()
    return _gender_predictions(model, keys).select(
        F.col("key").alias("firstname"), "p_female", "predicted_gender", is_held_out("key").alias("held_out")
    )


def _new_name_keys(spark: SparkSession, names: DataFrame) -> DataFrame:
    keyed = names.select("firstname", name_key("firstname").alias("key")).where(F.col("key").isNotNull())
    path = fresh_path(spark, "new-name-keys")
    keyed.write.parquet(path)
    return spark.read.parquet(path)


def predict_gender(spark: SparkSession, model_dir: str, names: DataFrame) -> DataFrame:
    """Score new names (a ``firstname`` column) with a kept gender model: firstname, p_female, predicted_gender."""
    model = suffix_model.SuffixModel.load(spark, model_dir)
    keyed = _new_name_keys(spark, names)
    predictions = _gender_predictions(model, keyed.select("key").distinct())
    return keyed.join(predictions, "key").select("firstname", "p_female", "predicted_gender")


def _origin_label_sets(clean: DataFrame, names: DataFrame) -> DataFrame:
    """(key, labels, rows): distinct per-row origin label sets per key, with their row counts."""
    norm = F.array_sort(F.array_compact(F.array_distinct(F.transform("origin", normalize_token))))
    sets = clean.where(F.col("firstname").isNotNull()).select("firstname", norm.alias("labels"))
    sets = sets.where(F.size("labels") > 0).groupBy("firstname", "labels").agg(F.count(F.lit(1)).alias("rows"))
    return sets.join(names, "firstname").groupBy("key", "labels").agg(F.sum("rows").alias("rows"))


def _suggest(model: suffix_model.SuffixModel, keys: DataFrame, smoothing: float | None) -> DataFrame:
    return suffix_model.top_labels(model, keys, SUGGESTIONS, smoothing)


def _hit_rate(label_sets: DataFrame, suggestions: DataFrame) -> float:
    joined = label_sets.join(suggestions.withColumnRenamed("labels", "suggested"), "key")
    row = joined.agg(
        F.sum(F.when(F.arrays_overlap("labels", "suggested"), F.col("rows")).otherwise(0)).alias("hits"),
        F.sum("rows").alias("rows"),
    ).first()
    return (row.hits or 0) / row.rows if row.rows else 0.0


def choose_smoothing(labels: DataFrame, names: DataFrame, label_sets: DataFrame) -> float | None:
    """The smoothing with the best hit rate on validation keys (ties go to the stronger smoothing).

    The validation model is written once and read back, so the trials do not
    recompute its count tables.
    """
    spark = labels.sparkSession
    train_keys = names.where(~is_held_out("key"))
    fit_part = training_rows(labels, train_keys.where(~is_validation("key")))
    model, _ = _fit_and_keep(spark, fit_part, "origin-validation")
    validation_keys = train_keys.where(is_validation("key")).select("key").distinct()
    validation_sets = label_sets.join(validation_keys, "key")
    best, best_rate = None, -1.0
    for smoothing in SMOOTHING_GRID:
        rate = _hit_rate(validation_sets, _suggest(model, validation_keys, smoothing))
        if rate >= best_rate:
            best, best_rate = smoothing, rate
    return best


def origin_suggestions(spark: SparkSession, clean: DataFrame, model_dir: str | None = None) -> DataFrame:
    """Choose the smoothing, fit on the non-held-out names, keep the model, suggest for every distinct name."""
    names = keyed_names(spark, clean)
    labels = origin_labels(clean)
    label_sets = _origin_label_sets(clean, names)
    smoothing = choose_smoothing(labels, names, label_sets)
    model, path = _fit_and_keep(spark, training_rows(labels, names), "origin", model_dir)
    spark.createDataFrame([(smoothing,)], "smoothing DOUBLE").write.parquet(f"{path}/settings")
    keys = names.select("key").distinct()
    best = _suggest(model, keys, smoothing)
    return best.select(
        F.col("key").alias("firstname"), F.col("labels").alias("origins"), is_held_out("key").alias("held_out")
    )


def suggest_origins(spark: SparkSession, model_dir: str, names: DataFrame) -> DataFrame:
    """Suggest origins for new names (a ``firstname`` column) with a kept origin model: firstname, origins."""
    model = suffix_model.SuffixModel.load(spark, model_dir)
    smoothing = spark.read.parquet(f"{model_dir}/settings").first().smoothing
    keyed = _new_name_keys(spark, names)
    best = _suggest(model, keyed.select("key").distinct(), smoothing)
    return keyed.join(best, "key").select("firstname", F.col("labels").alias("origins"))


def gender_from_name_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the gender model on non-held-out names and score every distinct name."""
    return gender_scores(spark, name_clean(spark, data_dir))


def origin_from_name_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the origin model on non-held-out names and suggest three origins per name."""
    return origin_suggestions(spark, name_clean(spark, data_dir))
