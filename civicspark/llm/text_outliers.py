"""Document statistics and robust multivariate outliers among them, per language and source.

A document's statistics become a vector on comparable scales. For every (language, source) the centre and
covariance of ordinary documents are estimated by the minimum covariance determinant: start from the half of
the documents closest to the medians, then repeat concentration steps, each of which estimates mean and
covariance from the closest documents and picks the closest ones anew. Documents whose squared Mahalanobis distance
passes a chi-square bound are outliers. Each step is a grouped sum of products, so a source of any size is
combined before it is shuffled, and only the numbers are kept between steps, not the texts.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicspark.llm.text import WHITE_SPACE
from civicspark.session import Scratch

SYMBOLS = "[#*$%&|<>]"
WINDOW = 5
VECTOR = ["symbols", "same_lines", "same_words", "word_length"]
PAIRS = [(i, j) for i in range(len(VECTOR)) for j in range(i + 1)]
BROADCAST_POOLS = 20_000  # estimates of so many sources take about 10 MB
# Differences smaller than these are ordinary in any text; they keep a covariance from collapsing when most
# documents of a source have the same value, such as no symbols at all.
LEAST_SPREAD = {"symbols": 0.04, "same_lines": 0.12, "same_words": 0.12, "word_length": 0.08}


def _with(value: Column, use) -> Column:
    """``use(value)`` with the value computed once, however often the result refers to it."""
    return F.transform(F.array(value), use)[0]


def _repeated_words(words: Column, size: Column) -> Column:
    """Words inside windows that occur at least twice."""
    def covered(hashes: Column) -> Column:
        # equal hashes become neighbours when sorted; their places are then laid out in text order
        by_hash = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return _with(by_hash, lambda s: _with(
            F.sort_array(F.transform(F.filter(s, lambda e, i: F.coalesce(F.get(s, i - 1)["h"] == e["h"], F.lit(False)) | F.coalesce(F.get(s, i + 1)["h"] == e["h"], F.lit(False))),
                                     lambda e: e["i"])),
            lambda at: F.aggregate(F.transform(at, lambda x, i: F.least(F.lit(WINDOW), F.coalesce(F.get(at, i + 1) - x, F.lit(WINDOW)))), F.lit(0), lambda a, x: a + x)))

    hashes = F.transform(F.sequence(F.lit(0), size - WINDOW), lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(WINDOW)]))
    counted = _with(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h)))
    return F.when(size < WINDOW, 0).otherwise(counted)


def text_statistics(text: Column) -> Column:
    """Counts of one text as a struct: n_words, word_chars, n_symbols, n_lines, n_dup_lines, n_repeat_words.

    ``n_lines`` are lines with a word and ``n_dup_lines`` those equal to an earlier one; ``n_repeat_words`` are words in
    five-word windows found twice or more. A null text has none of anything.
    """
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(text, WHITE_SPACE), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    of_words = _with(words, lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"), F.char_length(F.array_join(w, "")).cast("long").alias("word_chars"),
        _repeated_words(w, F.size(w)).cast("long").alias("n_repeat_words")))
    of_lines = _with(lines, lambda x: F.struct(F.size(x).cast("long").alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines")))
    symbols = (F.char_length(text) - F.char_length(F.regexp_replace(text, SYMBOLS, ""))).cast("long")
    return F.struct(of_words.alias("w"), of_lines.alias("l"), symbols.alias("n_symbols"))


def statistics_vector() -> dict[str, Column]:
    """Shares and mean word length, steadied for short texts by adding a few ordinary words or lines."""
    root_share = lambda part, whole, ordinary: F.sqrt(F.col(part) / (F.col(whole) + ordinary))
    return {"symbols": root_share("n_symbols", "word_chars", 200), "same_lines": root_share("n_dup_lines", "n_lines", 10),
            "same_words": root_share("n_repeat_words", "n_words", 50),
            "word_length": F.log((F.col("word_chars") + 250) / (F.col("n_words") + 50))}


def chi_square_share(x: float, degrees: int) -> float:
    """Share of a chi-square distribution with an even number of degrees of freedom below ``x``."""
    return 1 - math.exp(-x / 2) * sum((x / 2) ** k / math.factorial(k) for k in range(degrees // 2))


def chi_square_bound(share: float, degrees: int) -> float:
    low, high = 0.0, 1000.0
    for _ in range(100):
        middle = (low + high) / 2
        low, high = (middle, high) if chi_square_share(middle, degrees) < share else (low, middle)
    return high


def _distance(centred: list[Column], covariance: dict[tuple[int, int], Column]) -> tuple[dict[str, Column], Column]:
    """Squared Mahalanobis distance by the Cholesky factor: its named entries, to be computed per group, and the distance."""
    factor: dict[str, Column] = {}
    entry = lambda i, j: F.col(f"_f{i}{j}")
    for i in range(len(centred)):
        for j in range(i + 1):
            rest = covariance[i, j]
            for k in range(j):
                rest = rest - entry(i, k) * entry(j, k)
            factor[f"_f{i}{j}"] = F.sqrt(F.greatest(rest, F.lit(1e-9))) if i == j else rest / entry(j, j)
    solved: list[Column] = []
    for i, value in enumerate(centred):
        for k in range(i):
            value = value - entry(i, k) * solved[k]
        solved.append(value / entry(i, i))
    total = F.lit(0.0)
    for value in solved:
        total = total + value * value
    return factor, total


def _moments(core: DataFrame, key: str, prefix: str) -> DataFrame:
    """Mean and covariance of each group's core rows."""
    means = [F.avg(c).alias(f"{prefix}m{i}") for i, c in enumerate(VECTOR)]
    products = [F.covar_pop(VECTOR[i], VECTOR[j]).alias(f"{prefix}c{i}{j}") for i, j in PAIRS]
    return core.groupBy(key).agg(*means, *products)


def _drawn(name: str) -> Column:
    """A source's own estimate, drawn towards that of its language by the weight of its rows."""
    return F.col("_weight") * F.col(f"_own_{name}") + (1 - F.col("_weight")) * F.col(f"_all_{name}")


def outlier_distances(vectors: DataFrame, core_share: float = 0.5, steps: int = 4, equal_rows: int = 25) -> DataFrame:
    """Add ``distance``, the squared robust Mahalanobis distance of each row from its language and source.

    ``vectors`` has the columns of ``VECTOR``, ``lang`` and ``source``. Every source has estimates of its own, drawn towards those of
    its language. The fewer rows a source has, the more its language counts; at ``equal_rows`` both count the same.
    """
    scratch = Scratch(vectors.sparkSession, "outliers")
    rows = scratch.keep(vectors.withColumns({"pool": F.to_json(F.struct("lang", "source")), "_lang": F.to_json(F.struct("lang"))}))
    medians = lambda prefix: [F.percentile_approx(c, 0.5, 1000).alias(f"{prefix}m{i}") for i, c in enumerate(VECTOR)]
    weights = rows.groupBy("pool", "_lang").agg((F.count(F.lit(1)) / (F.count(F.lit(1)) + equal_rows)).alias("_weight"), *medians("_own_")) \
        .join(rows.groupBy("_lang").agg(*medians("_all_")), "_lang")
    pools = scratch.keep(weights.select("pool", "_lang", "_weight", *[_drawn(f"m{i}").alias(f"_m{i}") for i in range(len(VECTOR))]))
    few = pools.count() <= BROADCAST_POOLS
    # a source may hold a third of all rows: its estimates go to the rows where they lie, unless there are very many sources
    attach = lambda table, found: table.join(F.broadcast(found) if few else found, "pool")
    away = F.lit(0.0)
    for i, c in enumerate(VECTOR):
        away = away + F.pow((F.col(c) - F.col(f"_m{i}")) / LEAST_SPREAD[c], 2)
    measured = attach(rows, pools.drop("_lang")).select(*rows.columns, away.alias("distance"))
    # covariance of the closest share of a normal distribution is too small by this factor
    inner = chi_square_bound(core_share, len(VECTOR))
    widen = core_share / chi_square_share(inner, len(VECTOR) + 2)
    covariance = {(i, j): widen * _drawn(f"c{i}{j}") + (LEAST_SPREAD[VECTOR[i]] ** 2 if i == j else 0.0) for i, j in PAIRS}
    for _ in range(steps):
        measured = scratch.keep(measured)
        closest = F.percentile_approx("distance", core_share, 1000)
        bounds = measured.groupBy("pool", "_lang").agg(closest.alias("_own_bound")).join(measured.groupBy("_lang").agg(closest.alias("_all_bound")), "_lang")
        near = attach(measured, bounds.drop("_lang"))
        found = pools.select("pool", "_lang", "_weight").join(_moments(near.filter("distance <= _own_bound"), "pool", "_own_"), "pool") \
            .join(_moments(near.filter("distance <= _all_bound"), "_lang", "_all_"), "_lang")
        factor, _ = _distance([F.lit(0.0)] * len(VECTOR), covariance)
        for name, value in factor.items():
            found = found.withColumn(name, value)
        found = scratch.keep(found.select("pool", *[_drawn(f"m{i}").alias(f"_m{i}") for i in range(len(VECTOR))], *factor))
        _, distance = _distance([F.col(c) - F.col(f"_m{i}") for i, c in enumerate(VECTOR)], {(i, j): F.lit(0.0) for i, j in PAIRS})
        measured = attach(measured.drop("distance"), found).select(*rows.columns, distance.alias("distance"))
    return measured.drop("pool", "_lang")


def judge_documents(docs: DataFrame, confidence: float = 0.99999) -> DataFrame:
    """Decide which documents to keep by plain limits and by their distance from documents of their kind.

    Returns ``doc_id``, the counts of ``text_statistics``, ``base_failed`` (fewer than 10 words, or over a fifth of the words in
    repeated windows), ``distance`` and ``kept``. Documents that fail the plain limits don't take part in the
    estimates and have a null distance. A null text has no words and fails. Null languages and sources form groups
    of their own. Repeated rows are judged alike. An empty table gives an empty result.
    """
    counts = docs.select("doc_id", "lang", "source", text_statistics(F.col("text")).alias("s")) \
        .select("doc_id", "lang", "source", "s.w.*", "s.l.*", "s.n_symbols") \
        .withColumn("base_failed", (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words")))
    counts = Scratch(docs.sparkSession, "text-statistics").keep(counts)
    passed = outlier_distances(counts.filter("not base_failed").withColumns(statistics_vector()))
    columns = ["doc_id", "lang", "source", "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "base_failed"]
    bound = chi_square_bound(confidence, len(VECTOR))
    failed = counts.filter("base_failed").select(*columns, F.lit(None).cast("double").alias("distance"), F.lit(False).alias("kept"))
    return passed.select(*columns, "distance", (F.col("distance") <= bound).alias("kept")).unionByName(failed)


def drop_outliers(docs: DataFrame) -> DataFrame:
    """The documents that ``judge_documents`` keeps, with their columns as they are. Rows without ``doc_id`` stay."""
    rejected = judge_documents(docs).filter("not kept").select("doc_id").distinct()
    return docs.join(rejected, "doc_id", "left_anti").select(*docs.columns)
