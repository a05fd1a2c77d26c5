"""Learning jobs on incidents: label guesses, hotspots, clearance, forecasts.

Training and scoring run as Spark jobs: naive Bayes is counting with
``groupBy``, k-means and logistic regression use Spark MLlib, and the
forecast fits one least-squares line per municipality with the built-in
``regr_slope`` / ``regr_intercept`` aggregates.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from precinct.operators.dimensions import DEFAULT_BROADCAST_ROWS

TOKEN_PATTERN = r"[\p{L}\p{N}]+"


def tokens(text) -> "F.Column":
    """Lower-cased maximal runs of Unicode letters or digits."""
    return F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), 0)


def naive_bayes_guess(taxonomy: DataFrame, labels: DataFrame) -> DataFrame:
    """Multinomial naive Bayes trained on taxonomy labels, scoring ``labels``.

    Prior = share of labels per category; token likelihood with add-one
    smoothing over the training vocabulary.  Unknown tokens are ignored,
    repeated tokens count each time.  Returns ``(label, guess, probability)``
    with the posterior normalised over all categories; ties go to the
    smaller category name.

    Scores are built without a label x token x category product: each label
    meets only the categories its known tokens occur in, plus one small
    per-category base term.
    """
    train = taxonomy.select("category", F.explode(tokens(F.col("label"))).alias("token"))
    counts = train.groupBy("category", "token").agg(F.count(F.lit(1)).alias("n"))
    vocab = counts.select("token").distinct()
    vocab_size = vocab.agg(F.count(F.lit(1)).alias("V"))
    per_class = (taxonomy.groupBy("category").agg(F.count(F.lit(1)).alias("docs"))
                 .join(train.groupBy("category").agg(F.count(F.lit(1)).alias("tokens_in_class")),
                       "category", "left")
                 .fillna(0, ["tokens_in_class"]))
    total_docs = F.sum("docs").over(Window.partitionBy(F.lit(1)))
    classes = (per_class.withColumn("_k", F.lit(1))
               .join(vocab_size.withColumn("_k", F.lit(1)), "_k")
               .select("category", F.log(F.col("docs") / total_docs).alias("log_prior"),
                       F.log(F.col("tokens_in_class") + F.col("V")).alias("log_denominator")))

    label_tokens = (labels.select("label", F.posexplode(tokens(F.col("label"))).alias("_p", "token"))
                    .join(vocab, "token", "left_semi"))
    known = label_tokens.groupBy("label").agg(F.count(F.lit(1)).alias("n_tokens"))
    hits = (label_tokens.join(counts, "token")
            .groupBy("label", "category").agg(F.sum(F.log(F.col("n") + 1)).alias("hit")))
    hit_maps = hits.groupBy("label").agg(F.map_from_entries(
        F.collect_list(F.struct("category", "hit"))).alias("_hits"))

    # One row holding every category (a proven-small list: counted first).
    class_list = classes.agg(F.collect_list(F.struct("category", "log_prior", "log_denominator"))
                             .alias("_classes")).withColumn("_k", F.lit(1))
    if classes.count() <= DEFAULT_BROADCAST_ROWS:
        class_list = F.broadcast(class_list)
    scored = (labels.select("label").distinct()
              .join(known, "label", "left").fillna(0, ["n_tokens"])
              .join(hit_maps, "label", "left")
              .withColumn("_k", F.lit(1)).join(class_list, "_k"))
    scores = F.transform("_classes", lambda c: F.struct(
        (c["log_prior"] - F.col("n_tokens") * c["log_denominator"]
         + F.coalesce(F.try_element_at(F.col("_hits"), c["category"]), F.lit(0.0))).alias("s"),
        c["category"].alias("category")))
    scored = scored.withColumn("_s", scores)
    top = F.aggregate("_s", F.struct(F.lit(float("-inf")).alias("s"), F.lit(None).cast("string")
                                     .alias("category")),
                      lambda acc, t: F.when((t["s"] > acc["s"])
                                            | ((t["s"] == acc["s"]) & (t["category"] < acc["category"])),
                                            t).otherwise(acc))
    scored = scored.withColumn("_top", top)
    norm = F.aggregate("_s", F.lit(0.0), lambda acc, t: acc + F.exp(t["s"] - F.col("_top.s")))
    return scored.select("label", F.col("_top.category").alias("guess"),
                         (F.lit(1.0) / norm).alias("probability"))


def kmeans_hotspots(points: DataFrame, k: int = 8, seed: int = 7,
                    tol: float = 1e-6) -> DataFrame:
    """Assign located points to k spatial clusters (Spark MLlib k-means).

    Iterates until the centres move less than ``tol``.  Points that are null or
    infinite are left out.  Returns ``(row_id, cluster, centre_x, centre_y,
    distance_m, iterations)``.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    located = points.filter((F.abs("x") < math.inf) & (F.abs("y") < math.inf))
    features = VectorAssembler(inputCols=["x", "y"], outputCol="features").transform(located)
    model = KMeans(k=k, seed=seed, maxIter=2 ** 31 - 1, tol=tol, featuresCol="features",
                   predictionCol="cluster").fit(features)
    centres = model.clusterCenters()
    iterations = model.summary.numIter
    spark = points.sparkSession
    centre_df = spark.createDataFrame(
        [(i, float(c[0]), float(c[1])) for i, c in enumerate(centres)],
        "cluster int, centre_x double, centre_y double")
    assigned = model.transform(features).select("row_id", "x", "y", "cluster")
    return (assigned.join(F.broadcast(centre_df), "cluster")
            .select("row_id", "cluster", "centre_x", "centre_y",
                    F.sqrt((F.col("x") - F.col("centre_x")) ** 2
                           + (F.col("y") - F.col("centre_y")) ** 2).alias("distance_m"),
                    F.lit(iterations).cast("int").alias("iterations")))


def clearance_classifier(incidents: DataFrame, label_value: str = "Solved",
                         seed: int = 7) -> DataFrame:
    """Logistic regression of ``status == label_value`` on type, location
    code, municipality and hour; scores every incident.

    Trains on 80% of the rows with a status and reports the held-out area
    under the ROC curve in ``test_auc`` on every row.
    Returns ``(row_id, status, solved, p_solved, test_auc)``.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
    from pyspark.ml.functions import vector_to_array

    cats = ["occurrence_type", "location_code", "municipality", "hour"]
    df = incidents.select("row_id", "status", *[F.coalesce(F.col(c).cast("string"),
                                                             F.lit("(none)")).alias(c)
                                                  for c in cats])
    df = df.withColumn("solved", (F.col("status") == label_value).cast("double"))
    stages = [StringIndexer(inputCol=c, outputCol=f"{c}_i", handleInvalid="keep") for c in cats]
    stages.append(OneHotEncoder(inputCols=[f"{c}_i" for c in cats],
                                outputCols=[f"{c}_v" for c in cats], handleInvalid="keep"))
    stages.append(VectorAssembler(inputCols=[f"{c}_v" for c in cats], outputCol="features"))
    stages.append(LogisticRegression(featuresCol="features", labelCol="solved", maxIter=50,
                                     regParam=0.01))
    labelled = df.filter(F.col("status").isNotNull())
    train, test = labelled.randomSplit([0.8, 0.2], seed=seed)
    model = Pipeline(stages=stages).fit(train)
    auc = BinaryClassificationEvaluator(labelCol="solved").evaluate(model.transform(test)) \
        if test.limit(1).count() else None
    scored = model.transform(df)
    return scored.select("row_id", "status", F.col("solved").cast("boolean").alias("solved"),
                         vector_to_array("probability")[1].alias("p_solved"),
                         F.lit(auc).cast("double").alias("test_auc"))


def monthly_forecast(monthly: DataFrame) -> DataFrame:
    """Next month's count per municipality from a least-squares line over its
    whole history (gaps counted as 0), floored at 0.

    Input ``(municipality, month, incidents)`` with gaps already filled.
    """
    idx = F.months_between("month", F.lit("1970-01-01")).cast("int")
    fit = monthly.withColumn("_i", idx).groupBy("municipality").agg(
        F.regr_slope("incidents", "_i").alias("slope"),
        F.regr_intercept("incidents", "_i").alias("intercept"),
        F.max("month").alias("last_month"),
        F.max_by("incidents", "month").alias("last_count"),
        F.avg("incidents").alias("mean_count"),
        F.count(F.lit(1)).alias("history_months"))
    nxt = F.add_months("last_month", 1)
    line = F.col("intercept") + F.col("slope") * F.months_between(nxt, F.lit("1970-01-01"))
    forecast = F.greatest(F.coalesce(line, F.col("mean_count")), F.lit(0.0))
    return fit.select("municipality", nxt.alias("forecast_month"),
                      F.round(forecast, 2).alias("forecast"), "last_count", "history_months")
