"""Random-forest win forecasts on a date split.

Features are the schedule features (venue and opponent codes, kick-off
hour, weekday) and, for the form models, the eight trailing means.  The
forest follows a fixed recipe: 50 trees, a node is split only when both
children keep at least 5 rows (so only nodes of 10 or more rows split),
square-root feature sampling and seed 1.  Training rows are put into a fixed
number of partitions (the session's shuffle partition count, or more for
large archives, unless given), sorted within each, so a rerun on the same
configuration builds the same forest.

Schedule features take few values, however many matches there are. So large
archives are learned from as groups of equal rows, weighted by their number.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.functions.columns import kickoff_hour, parse_date, win_label
from pitchside.operators.indexing import dense_index
from pitchside.operators import metrics
from pitchside.operators.pairing import pair_sides
from pitchside.operators.versions import league_rows, stored_league_rows
from pitchside.operators.windows import complete_windows
from pitchside.plans.archive import split_column, with_schedule_features
from pitchside.plans.crawl import upcoming_fixtures
from pitchside.plans.form import ROLLING, form_rows
from pitchside.session import fresh_path, shared_dir
from pitchside.sources.tables import STATS, Tables

CUTOFF = "2022-01-01"
SCHEDULE = ["venue_code", "opp_code", "hour", "day_code"]
FORM = SCHEDULE + ROLLING
#: Most training rows of one task. Spark ML keeps almost 1 kB for each: its bins, and its draws and its node in every tree.
TASK_ROWS = 250_000
#: From more rows than this on, equal ones are put together where all predictors are schedule features.
GROUPED_ROWS = 1_000_000
#: Most values by which the forest tells the rows of one predictor apart.
BINS = 32


def forest(trees: int = 50, max_depth: int = 10, seed: int = 1, min_split: int = 10) -> RandomForestClassifier:
    """The forest recipe; only nodes of ``min_split`` or more rows split, into children of at least half as many.

    Node ids are cached instead of re-walking every tree for every row at
    each level, and up to 1 GB of split statistics is gathered per pass, so
    more nodes are split per pass over the data.  Neither changes the trees
    grown.  The few levels leave a short lineage, so no node ids are
    checkpointed.
    """
    return RandomForestClassifier(
        featuresCol="features", labelCol="label", numTrees=trees, maxDepth=max_depth,
        minInstancesPerNode=min_split // 2, featureSubsetStrategy="sqrt", seed=seed, maxBins=BINS,
        cacheNodeIds=True, maxMemoryInMB=1024, checkpointInterval=-1)


def _assemble(df: DataFrame, predictors: list[str]) -> DataFrame:
    return VectorAssembler(inputCols=predictors, outputCol="features").transform(df)


def weighted_groups(train: DataFrame, draws: int) -> DataFrame:
    """Rows of equal ``target`` and schedule features as at most ``draws`` rows, whose ``weight`` adds up to their number.

    A tree draws rows at random, so a group must not be a single one. Codes of names are told apart as finely as the
    forest can: neighbouring ones share the middle of their range. Its splits then lie between ranges, and fit codes as they are.
    """
    codes = ["venue_code", "opp_code"]
    last = train.agg(*(F.max(c).alias(c) for c in codes)).first()
    # One value is left for -1, the code of names that are missing.
    widths = {c: max(last[c], 0) // (BINS - 1) + 1 for c in codes}
    rows = train.withColumns({c: F.floor(F.col(c) / w) * w + (w - 1) / 2 for c, w in widths.items()})
    groups = rows.groupBy("target", *SCHEDULE).agg(F.count("*").alias("n")).withColumn("draws", F.least("n", F.lit(draws)))
    return groups.select("target", *SCHEDULE, (F.col("n") / F.col("draws")).alias("weight"), F.explode(F.sequence(F.lit(1).cast("bigint"), "draws")).alias("draw"))


def fit(train: DataFrame, predictors: list[str], order: list[str], partitions: int | None = None,
        **params) -> RandomForestClassificationModel:
    """Fit the forest on ``train`` (needs ``target``) in a fixed layout for repeatable trees.

    The partitions grow in number with the rows, not in size, as each is held by one task.
    """
    spark = train.sparkSession
    shared_dir(spark)
    rows, learner, columns = train.count(), forest(**params), ["features", "label"]
    if rows > GROUPED_ROWS and predictors == SCHEDULE:
        # Enough draws that a group which may be split off alone still counts as enough rows.
        train = weighted_groups(train, max(100, params.get("min_split", 0))).checkpoint()
        rows, order = train.count(), ["target", *SCHEDULE, "draw"]
        learner, columns = learner.setWeightCol("weight"), [*columns, "weight"]
    n = partitions or max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-rows // TASK_ROWS))
    fixed = train.repartition(n, *order).sortWithinPartitions(*order)
    data = _assemble(fixed.withColumn("label", F.col("target").cast("double")), predictors)
    return learner.fit(data.select(*columns))


def score(model: RandomForestClassificationModel, rows: DataFrame, predictors: list[str]) -> DataFrame:
    """Add ``probability`` (of a win) and ``predicted`` (1 exactly when probability > 0.5)."""
    out = model.transform(_assemble(rows, predictors))
    p = vector_to_array("probability")[1]
    out = out.withColumns({"_p": p}).drop("probability", "features", "rawPrediction", "prediction")
    return out.withColumns({"probability": F.col("_p"),
                            "predicted": (F.col("_p") > 0.5).cast("int")}).drop("_p")


def schedule_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """League rows with schedule features and a kick-off hour, dated."""
    t = Tables(spark, tables_dir)
    rows = stored_league_rows(t, ["time", "venue", "opponent", "result"])
    feats = with_schedule_features(rows, rows).withColumn("match_date", parse_date("date"))
    return feats.where(F.col("hour").isNotNull() & F.col("match_date").isNotNull())


def form_feature_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """League rows with schedule features and all eight trailing means, dated."""
    t = Tables(spark, tables_dir)
    rows = stored_league_rows(t, ["time", "venue", "opponent", "result", *STATS])
    formed = complete_windows(form_rows(rows), STATS)
    feats = with_schedule_features(formed, rows).withColumn("match_date", parse_date("date"))
    return feats.where(F.col("hour").isNotNull() & F.col("match_date").isNotNull())


def holdout(rows: DataFrame, predictors: list[str], cutoff: str = CUTOFF, **params):
    """Split by date, fit on the earlier rows, score the later ones: ``(train, scored)``."""
    shared_dir(rows.sparkSession)
    split = rows.withColumn("split", split_column("match_date", cutoff)).checkpoint()
    train = split.where(F.col("split") == "train")
    test = split.where(F.col("split") == "test")
    model = fit(train, predictors, ["league_id", "team", "date"], **params)
    scored = score(model, test, predictors).withColumn("actual", F.col("target"))
    return train, scored


def predict_matches(spark: SparkSession, tables_dir: str, cutoff: str = CUTOFF) -> DataFrame:
    """Win class and probability of test-period league matches (schedule features)."""
    _, scored = holdout(schedule_rows(spark, tables_dir), SCHEDULE, cutoff)
    return scored.select("league_id", "team", F.col("match_date").alias("date"), "actual",
                         "probability", "predicted")


def forecast_calibration(spark: SparkSession, tables_dir: str, cutoff: str = CUTOFF,
                         bins: int = 10) -> DataFrame:
    """How well the recent-form forest's win probabilities match what happened.

    The held-out test rows are grouped into probability bins; each bin gives
    its row count, mean predicted probability and observed win share.
    """
    _, scored = holdout(form_feature_rows(spark, tables_dir), FORM, cutoff)
    return metrics.calibration(scored, bins)


def _reported(predictions: DataFrame, reports: dict, out_dir: str | None) -> DataFrame:
    """Write ``predictions`` and, computed from what was written, each report (a function of them) beside
    them, in ``out_dir`` (which must not hold them yet; a new folder if None). Returns the predictions read back."""
    spark = predictions.sparkSession
    out = out_dir or fresh_path(spark, "forecast")
    predictions.write.parquet(f"{out}/predictions")
    written = spark.read.parquet(f"{out}/predictions")
    for name, report in reports.items():
        report(written).write.parquet(f"{out}/{name}")
    return written


def baseline_forecast(spark: SparkSession, tables_dir: str, cutoff: str = CUTOFF, out_dir: str | None = None,
                      **params) -> DataFrame:
    """Predicted and actual win of each test-period league match (schedule features).

    Their ``accuracy``, ``precision`` and ``confusion_matrix`` are written beside the ``predictions`` in
    ``out_dir``. ``params`` go to :func:`forest`, such as ``max_depth``.
    """
    _, scored = holdout(schedule_rows(spark, tables_dir), SCHEDULE, cutoff, **params)
    rows = scored.select("league_id", "team", F.col("match_date").alias("date"), "actual", "predicted")
    return _reported(rows, {"accuracy": metrics.accuracy, "precision": metrics.precision,
                            "confusion_matrix": metrics.confusion_matrix}, out_dir)


def holdout_evaluate(spark: SparkSession, tables_dir: str, cutoff: str = CUTOFF) -> DataFrame:
    """Sizes of the split and test precision of the recent-form forest."""
    train, scored = holdout(form_feature_rows(spark, tables_dir), FORM, cutoff)
    n_train = train.agg(F.count("*").alias("n_train")).withColumn("_one", F.lit(1))
    test = scored.agg(F.count("*").alias("n_test"),
                      F.count_if(F.col("predicted") == 1).alias("_p"),
                      F.count_if((F.col("predicted") == 1) & (F.col("actual") == 1)).alias("_tp")) \
        .withColumn("_one", F.lit(1))
    one = n_train.join(test, "_one")
    return one.select("n_train", "n_test",
                      F.when(F.col("_p") > 0, F.col("_tp") / F.col("_p")).otherwise(F.lit(0.0))
                      .alias("precision"))


def form_forecast(spark: SparkSession, tables_dir: str, cutoff: str = CUTOFF, out_dir: str | None = None,
                  **params) -> DataFrame:
    """Recent-form predictions of both sides of each test-period game, side by side.

    The ``predictions`` of all test rows are written to ``out_dir`` with their ``precision`` and, as
    ``agreed_picks``, how the backed side fared where only one is backed. ``params`` go to :func:`forest`.
    """
    aliases = Tables(spark, tables_dir).team_aliases
    _, scored = holdout(form_feature_rows(spark, tables_dir), FORM, cutoff, **params)

    def paired(rows: DataFrame) -> DataFrame:
        return pair_sides(rows, aliases, ["team", "opponent", "result", "actual", "predicted"],
                          ["team", "result", "actual", "predicted"])

    rows = scored.select("league_id", F.col("match_date").alias("date"), "team", "opponent", "result", "actual", "predicted")
    written = _reported(rows, {"precision": metrics.precision,
                               "agreed_picks": lambda r: metrics.agreed_picks(paired(r))}, out_dir)
    return paired(written).select("league_id", "date", "team_x", "opponent_x", "result_x", "actual_x",
                                  "predicted_x", "team_y", "result_y", "actual_y", "predicted_y")


def fit_forest(spark: SparkSession, tables_dir: str, cutoff: str = CUTOFF, model_path: str | None = None) -> DataFrame:
    """Train the schedule-feature forest on matches before the cutoff and save it.

    Returns one row per predictor with its importance, the number of
    training rows and where the model was saved (the shared folder unless a
    new path is given); load it with ``RandomForestClassificationModel.load``.
    """
    rows = schedule_rows(spark, tables_dir).withColumn("split", split_column("match_date", cutoff))
    train = rows.where(F.col("split") == "train").checkpoint()
    model = fit(train, SCHEDULE, ["league_id", "team", "date"])
    path = model_path or fresh_path(spark, "forest")
    model.save(path)
    n_train = train.count()
    imp = model.featureImportances.toArray().tolist()
    return spark.createDataFrame(
        [(f, float(v), n_train, model.getNumTrees, path) for f, v in zip(SCHEDULE, imp)],
        "feature string, importance double, n_train long, trees int, model_path string")


def per_league_forecast(spark: SparkSession, tables_dir: str, cutoff: str = CUTOFF,
                        parallelism: int | None = None, out_dir: str | None = None) -> DataFrame:
    """One recent-form forest per league, each scoring its own league's test rows.

    Codes are numbered within each league.  Leagues are fitted as
    independent Spark jobs submitted from a thread pool, ``parallelism`` at
    once (one per core, 32 at most, if None).  Each reads only the files of
    its league.  A league without training rows, or
    with one class only, predicts its training majority (0 if none).
    The ``precision`` of each league is written beside the ``predictions`` in ``out_dir``.
    """
    t = Tables(spark, tables_dir)
    rows = stored_league_rows(t, ["time", "venue", "opponent", "result", *STATS])
    formed = complete_windows(form_rows(rows), STATS)
    codes = {}
    for c in ("venue", "opponent"):
        d = rows.select("league_id", c).where(F.col(c).isNotNull()).distinct()
        idx = dense_index(d, ["league_id", c], id_col="_g")
        first = idx.groupBy("league_id").agg(F.min("_g").alias("_g0"))
        codes[c] = idx.join(first, "league_id").select(
            "league_id", c, (F.col("_g") - F.col("_g0")).cast("int").alias("code"))
    feats = formed.join(codes["venue"].withColumnRenamed("code", "venue_code"), ["league_id", "venue"], "left") \
        .join(codes["opponent"].withColumnRenamed("code", "opp_code"), ["league_id", "opponent"], "left")
    feats = feats.withColumns({
        "venue_code": F.coalesce("venue_code", F.lit(-1)),
        "opp_code": F.coalesce("opp_code", F.lit(-1)),
        "target": win_label("result"), "hour": kickoff_hour("time"),
        "match_date": parse_date("date")}).withColumn("day_code", F.weekday("match_date"))
    feats = feats.where(F.col("hour").isNotNull() & F.col("match_date").isNotNull()) \
        .withColumn("split", split_column("match_date", cutoff))
    shared_dir(spark)
    feats = feats.select("league_id", "team", "date", "match_date", "target", "split", *FORM)
    stored, scored = fresh_path(spark, "league-rows"), fresh_path(spark, "league-scores")
    feats.hint("rebalance", "league_id").write.partitionBy("league_id").parquet(stored)
    feats = spark.read.schema(feats.schema).parquet(stored)
    classes = feats.where(F.col("split") == "train").groupBy("league_id").agg(
        F.count("*").alias("n"), F.sum("target").alias("wins"))
    leagues = [r.league_id for r in feats.where(F.col("split") == "test").select("league_id").distinct().collect()]
    stats = {r.league_id: (r.n, r.wins) for r in classes.collect()}

    def run(league_id):
        test = feats.where((F.col("league_id") == league_id) & (F.col("split") == "test"))
        n, wins = stats.get(league_id, (0, 0))
        if n == 0 or wins in (0, n):
            majority = 1 if n and wins * 2 > n else 0
            return test.withColumn("predicted", F.lit(majority))
        train = feats.where((F.col("league_id") == league_id) & (F.col("split") == "train"))
        model = fit(train, FORM, ["team", "date"])
        return score(model, test, FORM)

    with ThreadPoolExecutor(parallelism or min(32, spark.sparkContext.defaultParallelism)) as pool:
        list(pool.map(lambda lid: run(lid).select(
            "league_id", "team", F.col("match_date").alias("date"),
            F.col("target").alias("actual"), F.col("predicted").cast("int").alias("predicted")
        ).write.parquet(f"{scored}/part={lid}"), leagues))
    if not leagues:
        return feats.where(F.lit(False)).select(
            "league_id", "team", F.col("match_date").alias("date"),
            F.col("target").alias("actual"), F.lit(0).alias("predicted"))
    out = spark.read.parquet(scored).drop("part")
    return _reported(out, {"precision": lambda rows: metrics.precision(rows, ["league_id"])}, out_dir)


def forecast_upcoming(spark: SparkSession, tables_dir: str, n: int = 2) -> DataFrame:
    """Win predictions for stored league fixtures without a result.

    The forest learns from archived league matches with a kick-off hour. Every fixture is scored, with -1 for a
    missing hour or weekday. Venue and opponent codes are numbered over the training and the scored rows together.
    """
    t = Tables(spark, tables_dir)
    train = league_rows(t.match_log, t.leagues, ["time", "venue", "opponent", "result"]).select(
        "league_id", "team", "date", "time", "venue", "opponent", "result")
    upcoming = upcoming_fixtures(spark, tables_dir, n).withColumn("date", F.col("date").cast("string"))
    code_rows = train.select("venue", "opponent").unionByName(upcoming.select("venue", "opponent"))
    shared_dir(spark)
    train_f = with_schedule_features(train, code_rows).where("hour is not null and day_code is not null").checkpoint()
    model = fit(train_f, SCHEDULE, ["league_id", "team", "date"])
    scored_in = with_schedule_features(upcoming.withColumn("result", F.lit(None).cast("string")), code_rows)
    scored_in = scored_in.fillna(-1, ["hour", "day_code"])
    scored = score(model, scored_in, SCHEDULE)
    return scored.select("league_id", "season", "team", F.col("date").cast("date").alias("date"),
                         "opponent", "predicted")


def precision_after(train: DataFrame, test: DataFrame, predictors: list[str], **params) -> DataFrame:
    """One row on ``test`` scored by a forest grown on ``train``: ``n_train``, ``n_test``, ``wins``, ``picks``, ``hits``
    and ``precision``, the share of picks that won (0 without picks, as when there is nothing to learn from)."""
    n_train = train.count()
    scored = score(fit(train, predictors, ["league_id", "team", "date"], **params), test, predictors) if n_train else test.withColumn("predicted", F.lit(0))
    picked, won = F.col("predicted") == 1, F.col("target") == 1
    counts = scored.agg(F.count("*").alias("n_test"), F.count_if(won).alias("wins"), F.count_if(picked).alias("picks"), F.count_if(picked & won).alias("hits"))
    share = F.when(F.col("picks") > 0, F.col("hits") / F.col("picks")).otherwise(0.0)
    return counts.select(F.lit(n_train).cast("bigint").alias("n_train"), "*", share.alias("precision"))


def tune_forest(spark: SparkSession, tables_dir: str, min_splits: tuple[int, ...] = (10, 50, 200), valid_from: str = "2021-01-01",
                cutoff: str = CUTOFF, out_dir: str | None = None) -> DataFrame:
    """The precision of recent-form forests that split nodes of so many rows or more, on matches from ``valid_from`` up to the cutoff.

    The best setting (of equals the smallest) is ``chosen``. Grown anew on all rows before the cutoff, it is then tested once on
    the rows after it. That result is written to ``held_out`` in ``out_dir``, which must not hold it yet (a new folder if None).
    """
    rows = form_feature_rows(spark, tables_dir).checkpoint()
    day, start, end = F.col("match_date"), F.lit(valid_from).cast("date"), F.lit(cutoff).cast("date")
    tried = [(s, precision_after(rows.where(day < start), rows.where((day >= start) & (day < end)), FORM, min_split=s).first()) for s in min_splits]
    best = min(tried, key=lambda x: (-x[1].precision, x[0]))[0]
    held_out = precision_after(rows.where(day < end), rows.where(day > end), FORM, min_split=best)
    held_out.withColumn("min_split", F.lit(best)).write.parquet(f"{out_dir or fresh_path(spark, 'tuning')}/held_out")
    return spark.createDataFrame([(s, r.n_train, r.n_test, r.precision, s == best) for s, r in tried],
                                 "min_split int, n_train bigint, n_valid bigint, precision double, chosen boolean")


def yearly_backtest(spark: SparkSession, tables_dir: str, parallelism: int = 1) -> DataFrame:
    """The recent-form forest tested on each calendar year, grown on everything before it. The first of January is in neither.

    ``parallelism`` years are fitted at once. Each holds its training rows in memory, and on disk where that is full.
    """
    rows = form_feature_rows(spark, tables_dir).withColumn("year", F.year("match_date")).checkpoint()
    first = lambda year: F.make_date(F.lit(year), F.lit(1), F.lit(1))
    # One value per calendar year.
    years = sorted(r.year for r in rows.where(F.col("match_date") > F.trunc("match_date", "year")).select("year").distinct().collect())
    start = rows.agg(F.min("year")).first()[0]

    def test(year: int) -> tuple:
        return year, *precision_after(rows.where(F.col("match_date") < first(year)), rows.where((F.col("year") == year) & (F.col("match_date") > first(year))), FORM).first()

    with ThreadPoolExecutor(parallelism) as pool:
        out = list(pool.map(test, [y for y in years if y > start]))
    return spark.createDataFrame(out, "year int, n_train bigint, n_test bigint, wins bigint, picks bigint, hits bigint, precision double")


def predictor_importance(spark: SparkSession, tables_dir: str, cutoff: str = CUTOFF) -> DataFrame:
    """How much precision the recent-form forest loses on later matches when one predictor's values are shuffled among them."""
    rows = form_feature_rows(spark, tables_dir).withColumn("split", split_column("match_date", cutoff)).checkpoint()
    model = fit(rows.where("split = 'train'"), FORM, ["league_id", "team", "date"])
    test = rows.where("split = 'test'").select("league_id", "team", "date", "target", *FORM)
    # Each row gets another one at random, whose values it borrows one predictor at a time.
    key = ["league_id", "team", "date"]
    own, other = (dense_index(test, [F.xxhash64(F.lit(salt), *key), *key], "place") for salt in (1, 2))
    both = own.join(other.select("place", *(F.col(p).alias(f"{p}_other") for p in FORM)), "place")
    values = lambda name: F.struct(F.lit(name).alias("predictor"), *(F.col(f"{p}_other" if p == name else p).alias(p) for p in FORM))
    variants = both.select("target", F.explode(F.array(*(values(name) for name in ["", *FORM]))).alias("v")).select("target", "v.*")
    picked = F.col("predicted") == 1
    found = score(model, variants, FORM).groupBy("predictor").agg(F.count("*").alias("n_test"), F.count_if(picked).alias("picks"), F.count_if(picked & (F.col("target") == 1)).alias("hits"))
    found = found.withColumn("found", F.when(F.col("picks") > 0, F.col("hits") / F.col("picks")).otherwise(0.0)).checkpoint()
    whole = found.where("predictor = ''").select("found").scalar()
    return found.where("predictor <> ''").select("predictor", "n_test", whole.alias("precision"), F.col("found").alias("shuffled_precision"), (whole - F.col("found")).alias("loss"))


OUTCOMES = ["W", "D", "L"]
GAME = ["hour", "day_code", *(f"{c}_{side}" for side in "xy" for c in ROLLING)]


def game_feature_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """League games, home side ``x`` and away side ``y``, with the recent form of both, for games that have all of it and a result."""
    t = Tables(spark, tables_dir)
    shared_dir(spark)
    rows = league_rows(t.match_log, t.leagues, ["time", "venue", "opponent", "result", *STATS])
    # Both sides of the pairing read these rows, so they are stored, without the statistics behind the means.
    formed = complete_windows(form_rows(rows), STATS).select("league_id", "date", "team", "opponent", "venue", "time", "result", *ROLLING).checkpoint()
    games = pair_sides(formed, t.team_aliases, ["team", "venue", "time", "result", *ROLLING], ["team", *ROLLING])
    games = games.where("venue_x = 'Home'").withColumns({"match_date": parse_date("date"), "hour": kickoff_hour("time_x")}).withColumn("day_code", F.weekday("match_date"))
    return games.where(F.col("result_x").isin(*OUTCOMES)).dropna(subset=["hour", "match_date"]).drop("venue_x", "time_x")


def outcome_matrix(scored: DataFrame) -> DataFrame:
    """Rows with each ``actual`` result by predicted result; empty cells 0."""
    counts = scored.groupBy("actual").agg(*(F.count_if(F.col("predicted") == o).alias(f"predicted_{o}") for o in OUTCOMES))
    every = scored.sparkSession.createDataFrame([(o,) for o in OUTCOMES], "actual string")
    return every.join(counts, "actual", "left").fillna(0)


def game_forecast(spark: SparkSession, tables_dir: str, cutoff: str = CUTOFF, out_dir: str | None = None) -> DataFrame:
    """The chances of home win, draw and away win of each league game after the cutoff, from both sides' recent form.

    The forest learns from games before it. ``accuracy`` and ``outcome_matrix`` are written beside the ``predictions`` in ``out_dir``.
    """
    label = F.array_position(F.array(*map(F.lit, OUTCOMES)), F.col("result_x")) - 1
    rows = game_feature_rows(spark, tables_dir).withColumns({"target": label, "split": split_column("match_date", cutoff)}).checkpoint()
    model = fit(rows.where("split = 'train'"), GAME, ["league_id", "date", "team_x", "team_y"])
    # A result that never occurs before the cutoff has no place in the model's output.
    chances = vector_to_array("probability")
    scored = model.transform(_assemble(rows.where("split = 'test'"), GAME)).withColumns(
        {f"p_{name}": F.coalesce(F.get(chances, F.lit(i)), F.lit(0.0)) for i, name in enumerate(("home", "draw", "away"))})
    likeliest = F.when((F.col("p_home") >= F.col("p_draw")) & (F.col("p_home") >= F.col("p_away")), "W").when(F.col("p_draw") >= F.col("p_away"), "D").otherwise("L")
    out = scored.select("league_id", F.col("match_date").alias("date"), F.col("team_x").alias("home_team"), F.col("team_y").alias("away_team"),
                        F.col("result_x").alias("actual"), "p_home", "p_draw", "p_away", likeliest.alias("predicted"))
    return _reported(out, {"accuracy": metrics.accuracy, "outcome_matrix": outcome_matrix}, out_dir)
