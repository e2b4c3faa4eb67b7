"""Census-block broadband filings reduced to dissolved provider footprints.

``block_filings`` holds one filing of a provider for a census block and technology code, with the
block polygon as WKT. The job classifies codes into four technologies, reduces each technology's
filings (best speed pair per block and trade name for DSL and cable; every distinct offer for fiber
and fixed wireless), dissolves the kept blocks into one footprint per provider, trade name, filer,
speed pair and technology, maps the footprints onto a platform template and stores them as layers.

All four technologies run in one plan keyed by ``TECH``; there is no loop over technologies or
providers on the driver.
"""

from __future__ import annotations

import datetime
import zlib

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicspark.functions.geometry import is_valid_wkt, parse_wkt, shape_area, shape_bounds, shape_points, shape_rings
from civicspark.functions.text import layer_name, sanitize_name
from civicspark.operators.dissolve import SCALE_DIGITS, components, dissolve, ring_edges
from civicspark.operators.relational import crowded_join, large
from civicspark.plans.publishing import dataset_tables, publish_state, published_layers, scan_layers
from civicspark.sources.sinks import replace_table, warehouse_root, write_quarantine
from civicspark.sources.tables import SCHEMAS, conform, read_table
from civicspark.session import Scratch, table_path

# Filing technology codes of each technology class.
TECH_CODES: dict[str, list[int]] = {
    "DSL": [10, 11, 12, 20, 30],
    "Cable": [40, 41, 42, 43],
    "Fiber": [50],
    "Fixed Wireless": [70],
}
BEST_SPEED_TECHS = ["DSL", "Cable"]
ALL_OFFER_TECHS = ["Fiber", "Fixed Wireless"]
FOOTPRINT_KEYS = ["ProviderName", "DBAName", "FRN", "MaxAdDown", "MaxAdUp", "TECH"]
OFFER_COLUMNS = ["GEOID10", "ProviderName", "DBAName", "FRN", "MaxAdDown", "MaxAdUp", "geometry", "TECH"]
# Template fields filled from the footprint columns.
TEMPLATE_FIELDS = {"PROVIDER": "ProviderName", "PRVDER_DBA": "DBAName", "FCC_FRN": "FRN",
                   "MxAdActDwn": "MaxAdDown", "MxAdActUp": "MaxAdUp"}
# Bookkeeping fields a template may carry that footprints never fill.
TEMPLATE_DROPPED = ["OBJECTID", "Shape_Leng", "Shape_Area"]
DEFAULT_SRID = 4326


def tech_class(code: Column | str = "TechCode") -> Column:
    """Technology class of a filing code, NULL for codes outside the four classes."""
    c = F.col(code) if isinstance(code, str) else code
    out = None
    for tech, codes in TECH_CODES.items():
        out = F.when(c.isin(*codes), F.lit(tech)) if out is None else out.when(c.isin(*codes), F.lit(tech))
    return out


def classify_tech(filings: DataFrame) -> DataFrame:
    """Filings of the four classes with their ``TECH``; other codes are dropped."""
    codes = [c for cs in TECH_CODES.values() for c in cs]
    return filings.filter(F.col("TechCode").isin(*codes)).withColumn("TECH", tech_class())


def blocks_per_tech(filings: DataFrame, techs: list[str] = BEST_SPEED_TECHS) -> DataFrame:
    """Distinct census blocks with filings, per technology."""
    return classify_tech(filings).filter(F.col("TECH").isin(*techs)).groupBy("TECH") \
        .agg(F.count_distinct("GEOID10").alias("blocks"))


def _by_block(filings: DataFrame) -> DataFrame:
    """Classified filings hash-partitioned by (TECH, GEOID10).

    Both reductions group, join and de-duplicate on keys that include these two columns, so this
    one exchange serves all of them, and Spark reuses it when both reductions run in one plan.
    """
    return classify_tech(filings).repartition("TECH", "GEOID10")


def best_speed_per_block(filings: DataFrame, techs: list[str] = BEST_SPEED_TECHS) -> DataFrame:
    """Per block and trade name, the filing rows matching the best advertised speed pair.

    The pick orders a (block, trade name)'s filings by download, then upload, descending, then FRN
    and provider name ascending, NULLs last, and takes each column's first non-NULL value, so a
    pick may combine rows. Filings of the block whose speeds and FRN equal a pick (NULL matching
    NULL) are kept under that pick's names.

    The filings are shuffled once, by (TECH, GEOID10). Within that partitioning a window per trade
    name computes each pick, a window per block gathers the block's picks (one per trade name), and
    every row is matched against them; the final de-duplication needs no further exchange.
    """
    s = _by_block(filings).filter(F.col("TECH").isin(*techs))
    order = [F.col("MaxAdDown").desc_nulls_last(), F.col("MaxAdUp").desc_nulls_last(),
             F.col("FRN").asc_nulls_last(), F.col("ProviderName").asc_nulls_last()]
    per_name = Window.partitionBy("TECH", "GEOID10", "DBAName").orderBy(*order) \
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    pick = F.struct(F.col("DBAName").alias("DBAName"),
                    *[F.first(c, ignorenulls=True).over(per_name).alias(c) for c in ["ProviderName", "FRN", "MaxAdDown", "MaxAdUp"]])
    with_pick = s.withColumn("_pick", F.when(F.col("DBAName").isNotNull(), pick))
    per_block = Window.partitionBy("TECH", "GEOID10")
    with_picks = with_pick.withColumn("_picks", F.collect_set("_pick").over(per_block))
    matched = with_picks.select("*", F.explode("_picks").alias("_p")).filter(
        F.col("_p.ProviderName").isNotNull()
        & F.col("MaxAdDown").eqNullSafe(F.col("_p.MaxAdDown")) & F.col("MaxAdUp").eqNullSafe(F.col("_p.MaxAdUp"))
        & F.col("FRN").eqNullSafe(F.col("_p.FRN")))
    return matched.select("GEOID10", F.col("_p.ProviderName").alias("ProviderName"), F.col("_p.DBAName").alias("DBAName"),
                          "FRN", "MaxAdDown", "MaxAdUp", "geometry", "TECH").distinct()


def distinct_offers(filings: DataFrame, techs: list[str] = ALL_OFFER_TECHS) -> DataFrame:
    """Every distinct (block, names, FRN, speed pair, geometry) offer per technology."""
    return _by_block(filings).filter(F.col("TECH").isin(*techs)).select(*OFFER_COLUMNS).dropDuplicates()


def kept_offers(filings: DataFrame, best_speeds: DataFrame | None = None) -> DataFrame:
    """The block offers that form footprints: both reductions, rows without a trade name dropped.

    ``best_speeds`` is the result of :func:`best_speed_per_block` for these filings, where it is stored already."""
    best_speeds = best_speeds or best_speed_per_block(filings)
    return best_speeds.unionByName(distinct_offers(filings)).filter(F.col("DBAName").isNotNull())


def provider_footprints(filings: DataFrame) -> DataFrame:
    """One dissolved footprint per (provider, trade name, FRN, speed pair, technology)."""
    return _footprints(kept_offers(filings))


def _footprints(offers: DataFrame) -> DataFrame:
    d = dissolve(offers, FOOTPRINT_KEYS, "GEOID10")
    return d.select(*FOOTPRINT_KEYS, F.col("polygons").cast("bigint").alias("blocks"), "area", "perimeter", "parts", "holes", "geometry")


def footprint_components(filings: DataFrame) -> DataFrame:
    """Each footprint block labelled with the smallest block id of its edge-connected piece."""
    return components(kept_offers(filings), FOOTPRINT_KEYS, "GEOID10")


def _holds_point(edges: Column, x: Column, y: Column) -> Column:
    """Whether a polygon, as all edges of its rings, contains a snapped point; its border belongs to it."""
    wide = lambda c: c.cast("decimal(18,0)")

    def turn(e: Column) -> Column:
        return wide(e["x2"] - e["x1"]) * wide(y - e["y1"]) - wide(x - e["x1"]) * wide(e["y2"] - e["y1"])

    on_border = F.exists(edges, lambda e: (turn(e) == 0) & x.between(F.least(e["x1"], e["x2"]), F.greatest(e["x1"], e["x2"]))
                         & y.between(F.least(e["y1"], e["y2"]), F.greatest(e["y1"], e["y2"])))
    passed = F.filter(edges, lambda e: ((e["y1"] > y) != (e["y2"] > y)) & ((turn(e) > 0) == (e["y2"] > e["y1"])))
    return on_border | (F.size(passed) % 2 == 1)


def location_footprints(locations: DataFrame, filings: DataFrame, cell: float = 0.005) -> DataFrame:
    """Every pair of a location and a footprint that contains it, by position alone.

    A footprint is the union of its blocks, so it contains the points that its blocks contain. Locations meet
    only blocks whose bounds share their cell of a grid, ``cell`` degrees wide; blocks then lead to footprints.
    Locations in the same blocks have the same footprints, which are therefore gathered once per set of blocks.
    A polygon that can't be read fails the job with the name of its group, as in dissolving.
    """
    unit = 10 ** SCALE_DIGITS
    width = int(cell * unit)
    offers = kept_offers(filings).withColumn("shape", F.xxhash64("geometry"))
    unreadable = F.raise_error(F.concat(F.lit("cannot place group "), F.col("_group"), F.lit(": a polygon's WKT cannot be read")))
    shapes = offers.groupBy("shape", "geometry").agg(F.min(F.to_json(F.struct(*FOOTPRINT_KEYS))).alias("_group")) \
        .select("shape", F.explode(F.coalesce(parse_wkt("geometry"), unreadable)).alias("_p")) \
        .select("shape", F.flatten(F.transform("_p", lambda r, i: ring_edges(r, i == 0))).alias("edges"))
    place = lambda c: F.floor(c / F.lit(width)).cast("long")
    bound = lambda pick, axis: pick(F.transform("edges", lambda e: e[axis]))
    # a polygon without edges has no bounds, and so no cells
    shapes = shapes.select("*", bound(F.array_min, "x1").alias("x1"), bound(F.array_max, "x1").alias("x2"), bound(F.array_min, "y1").alias("y1"), bound(F.array_max, "y1").alias("y2")) \
        .withColumn("cx", F.explode(F.sequence(place(F.col("x1")), place(F.col("x2"))))) \
        .withColumn("cy", F.explode(F.sequence(place(F.col("y1")), place(F.col("y2")))))
    snap = lambda c: F.round(F.col(c) * float(unit)).cast("long")
    points = locations.select("bsl_id", snap("longitude").alias("px"), snap("latitude").alias("py")) \
        .withColumn("cx", place(F.col("px"))).withColumn("cy", place(F.col("py")))
    # the bounds are quickly compared and leave few polygons to test
    inside = crowded_join(points, shapes, ["cx", "cy"]).filter(
        F.col("px").between(F.col("x1"), F.col("x2")) & F.col("py").between(F.col("y1"), F.col("y2")) & _holds_point(F.col("edges"), F.col("px"), F.col("py")))
    found = Scratch(locations.sparkSession, "location-footprints").keep(
        inside.groupBy("bsl_id").agg(F.sort_array(F.collect_set("shape")).alias("shapes")))
    around = found.select("shapes").distinct().select("shapes", F.explode("shapes").alias("shape")) \
        .join(large(offers.select("shape", *FOOTPRINT_KEYS).distinct()), "shape").select("shapes", *FOOTPRINT_KEYS).distinct()
    return crowded_join(found, around, ["shapes"]) \
        .select("bsl_id", "TECH", *[F.col(source).alias(field) for field, source in TEMPLATE_FIELDS.items()])


def _filed_on_two_dates(snapshots: DataFrame, earlier: datetime.date | None, later: datetime.date | None, *more: Column) -> DataFrame:
    """Per technology, trade name and block: whether it is filed on each date, and the aggregates ``more``."""
    if earlier is None or later is None:
        latest = [r.FilingDate for r in snapshots.select("FilingDate").distinct().orderBy(F.desc("FilingDate")).limit(2).collect()]
        later, earlier = (latest[0], latest[1]) if len(latest) == 2 else (None, None)
    counted = classify_tech(snapshots).filter(F.col("DBAName").isNotNull() & F.col("FilingDate").isin(earlier, later))
    on = lambda date: F.max(F.col("FilingDate") == F.lit(date))
    return counted.groupBy("TECH", "DBAName", "GEOID10").agg(on(earlier).alias("_before"), on(later).alias("_after"), *more)


def footprint_changes(snapshots: DataFrame, earlier: datetime.date | None = None, later: datetime.date | None = None) -> DataFrame:
    """Per technology and trade name: blocks filed on two dates, gained and lost between them.

    The dates default to the two latest of the table; with a single date there are no rows.
    """
    blocks = _filed_on_two_dates(snapshots, earlier, later)
    return blocks.groupBy("TECH", "DBAName").agg(
        F.count_if("_before").alias("blocks_before"), F.count_if("_after").alias("blocks_after"),
        F.count_if(~F.col("_before")).alias("gained"), F.count_if(~F.col("_after")).alias("lost"))


def footprint_change_map(snapshots: DataFrame, earlier: datetime.date | None = None, later: datetime.date | None = None) -> DataFrame:
    """The areas behind :func:`footprint_changes`: gained and lost blocks of each trade name, dissolved and measured."""
    blocks = _filed_on_two_dates(snapshots, earlier, later, F.collect_set("geometry").alias("_shapes")).filter("_before != _after")
    changed = blocks.select("TECH", "DBAName", F.when(F.col("_after"), "gained").otherwise("lost").alias("change"), "GEOID10",
                            F.explode_outer("_shapes").alias("geometry"))
    return dissolve(changed, ["TECH", "DBAName", "change"], "GEOID10").select(
        "TECH", "DBAName", "change", F.col("polygons").cast("bigint").alias("blocks"), "area", "perimeter", "parts", "holes", "geometry")


def default_template(spark: SparkSession, srid: int = DEFAULT_SRID) -> DataFrame:
    """A rowless platform layer: the five target fields, a notes field and a labelled geometry."""
    schema = T.StructType([
        T.StructField("OBJECTID", T.LongType()), T.StructField("PROVIDER", T.StringType()),
        T.StructField("PRVDER_DBA", T.StringType()), T.StructField("FCC_FRN", T.StringType()),
        T.StructField("MxAdActDwn", T.DoubleType()), T.StructField("MxAdActUp", T.DoubleType()),
        T.StructField("NOTES", T.StringType()), T.StructField("Shape_Leng", T.DoubleType()),
        T.StructField("Shape_Area", T.DoubleType()),
        T.StructField("geometry", T.StringType(), metadata={"srid": srid}),
    ])
    return spark.createDataFrame([], schema)


def template_srid(template: DataFrame) -> int:
    return int(template.schema["geometry"].metadata.get("srid", DEFAULT_SRID)) if "geometry" in template.columns else DEFAULT_SRID


def conform_footprints(footprints: DataFrame, template: DataFrame) -> DataFrame:
    """Footprints on the template's fields, flagged as filing data, geometry labelled with the
    template's spatial reference. Template-only fields are NULL; the template adds no rows."""
    mapped = footprints.withColumns({t: F.col(s) for t, s in TEMPLATE_FIELDS.items()})
    mapped = mapped.drop(*TEMPLATE_FIELDS.values()).withColumn("FCCForm477", F.lit("Y"))
    typed = template.select(*[F.col(c) for c in template.columns if c != "geometry"], F.col("geometry").cast("string"))
    merged = mapped.unionByName(typed, allowMissingColumns=True)
    extra = [c for c in template.columns if c not in TEMPLATE_FIELDS and c not in TEMPLATE_DROPPED and c != "geometry"]
    out = merged.select("TECH", *TEMPLATE_FIELDS.keys(), "FCCForm477", *extra, "area", "geometry")
    return out.withMetadata("geometry", {"srid": template_srid(template)})


def process_filings(filings: DataFrame, template: DataFrame, state: str = "AR", date: str = "12.2020",
                    out_root: str | None = None, publish_to: str | None = None, datasets: str = "published") -> DataFrame:
    """The whole job. Returns one row per (TECH, layer): the raw trade names sharing the layer, its
    footprints and its distinct blocks. With ``out_root`` the layers are stored; with ``publish_to`` the finished layers are
    also put into one dataset per technology, which all states share (``publishing``)."""
    spark = filings.sparkSession
    best_speeds = best_speed_per_block(filings)
    if out_root:
        best_speeds = replace_table(best_speeds, f"filings_{state}_best_speed_blocks", out_root, partition_by=["TECH"])
    offers = kept_offers(filings, best_speeds).withColumn("layer", layer_name(F.lit(state), "DBAName", "TECH", F.lit(date)))
    if out_root:
        # few files per layer, and no layer in a single task; all later steps read the stored offers
        spread = offers.repartition("TECH", "layer", F.pmod(F.xxhash64("GEOID10"), F.lit(4)))
        offers = replace_table(spread, f"filings_{state}_provider_blocks", out_root, partition_by=["TECH", "layer"])
    conformed = conform_footprints(_footprints(offers), template) \
        .withColumn("layer", layer_name(F.lit(state), "PRVDER_DBA", "TECH", F.lit(date)))
    if out_root:
        conformed = replace_table(conformed, f"filings_{state}_footprints", out_root, partition_by=["TECH", "layer"])
    per_layer = offers.groupBy("TECH", "layer").agg(
        F.array_sort(F.collect_set("DBAName")).alias("dba_names"), F.count_distinct("GEOID10").alias("blocks"))
    counts = conformed.groupBy("TECH", "layer").agg(F.count(F.lit(1)).alias("footprints"))
    layers = per_layer.join(counts, ["TECH", "layer"], "left").select(
        "TECH", "layer", "dba_names", F.coalesce("footprints", F.lit(0)).cast("bigint").alias("footprints"), "blocks")
    if out_root and publish_to:
        publish_state(conformed, layers, state, datasets, publish_to)
    return layers


def read_feature_layer(spark: SparkSession, path: str, srid: int = DEFAULT_SRID, quarantine_root: str | None = None,
                       schema: T.StructType = SCHEMAS["block_filings"]) -> DataFrame:
    """Read a filings layer with its declared schema and parse each geometry into ``shape``.

    Rows whose WKT cannot be read are left out (and written to ``quarantine_root`` when given).
    The parsed column carries the layer's spatial reference as column metadata.
    """
    raw = conform(spark.read.parquet(path), schema)
    if quarantine_root:
        write_quarantine(raw.filter(~is_valid_wkt("geometry")), quarantine_root, "unreadable_geometry")
    parsed = raw.filter(is_valid_wkt("geometry")).withColumn("shape", parse_wkt("geometry"))
    return parsed.withMetadata("shape", {"srid": srid}).withMetadata("geometry", {"srid": srid})


def feature_layer_report(layer: DataFrame) -> DataFrame:
    """Per readable row: ring and point counts, area and bounds of its geometry."""
    x0, y0, x1, y1 = shape_bounds("shape")
    return layer.select("LogRecNo", "GEOID10", shape_rings("shape").alias("rings"), shape_points("shape").alias("points"),
                        shape_area("shape").alias("area"), x0.alias("min_x"), y0.alias("min_y"), x1.alias("max_x"), y1.alias("max_y"))


def sanitize_names(filings: DataFrame) -> DataFrame:
    """Each distinct trade name and its cleaned layer-name form."""
    return filings.select("DBAName").filter(F.col("DBAName").isNotNull()).distinct() \
        .withColumn("clean_name", sanitize_name("DBAName"))


def block_competition(filings: DataFrame) -> DataFrame:
    """Per (block, technology): trade names, filers, best download and filings."""
    return classify_tech(filings).groupBy("GEOID10", "TECH").agg(
        F.size(F.collect_set("DBAName")).cast("bigint").alias("trade_names"),
        F.size(F.collect_set("FRN")).cast("bigint").alias("filers"),
        F.max("MaxAdDown").alias("best_down"), F.count(F.lit(1)).alias("filings"))


def footprint_locations(filings: DataFrame, locations: DataFrame) -> DataFrame:
    """Per (technology, trade name): blocks filed and the serviceable locations and units in them."""
    filed = classify_tech(filings).filter(F.col("DBAName").isNotNull()).select("TECH", "DBAName", "GEOID10").distinct()
    per_block = locations.groupBy(F.col("block_geoid").alias("GEOID10")).agg(
        F.count(F.lit(1)).alias("_locs"), F.sum("unit_count").alias("_units"))
    joined = filed.join(per_block, "GEOID10", "left")
    return joined.groupBy("TECH", "DBAName").agg(
        F.count(F.lit(1)).alias("blocks"),
        F.coalesce(F.sum("_locs"), F.lit(0)).cast("bigint").alias("locations"),
        F.coalesce(F.sum("_units"), F.lit(0)).cast("bigint").alias("units"))


def approx_blocks_per_provider(filings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per trade name: exact filings and a HyperLogLog++ estimate of distinct blocks."""
    return filings.filter(F.col("DBAName").isNotNull()).groupBy("DBAName").agg(
        F.count(F.lit(1)).alias("filings"), F.approx_count_distinct("GEOID10", rsd).cast("bigint").alias("approx_blocks"))


def layer_name_clashes(filings: DataFrame) -> DataFrame:
    """Cleaned names shared by several raw trade names, with the names and their filings."""
    per_name = filings.filter(F.col("DBAName").isNotNull()).groupBy("DBAName").agg(F.count(F.lit(1)).alias("_n"))
    grouped = per_name.withColumn("clean_name", sanitize_name("DBAName")).groupBy("clean_name").agg(
        F.array_sort(F.collect_list("DBAName")).alias("names"), F.sum("_n").alias("filings"), F.count(F.lit(1)).alias("_k"))
    return grouped.filter(F.col("_k") >= 2).select("clean_name", "names", F.col("filings").cast("bigint").alias("filings"))


def trade_names_per_filer(filings: DataFrame) -> DataFrame:
    """Per filer number: legal names, trade names, rows without a trade name, codes and blocks."""
    return filings.groupBy("FRN").agg(
        F.array_sort(F.collect_set("ProviderName")).alias("provider_names"),
        F.array_sort(F.collect_set("DBAName")).alias("trade_names"),
        F.sum(F.col("DBAName").isNull().cast("bigint")).alias("null_trade_name_rows"),
        F.array_sort(F.collect_set("TechCode")).alias("tech_codes"),
        F.count_distinct("GEOID10").alias("blocks"))


def county_outlines(filings: DataFrame) -> DataFrame:
    """Per county (first five GEOID10 characters): the union of its filed blocks, measured."""
    blocks = filings.select(F.substring("GEOID10", 1, 5).alias("county"), "GEOID10", "geometry")
    d = dissolve(blocks, ["county"], "GEOID10", with_wkt=False)
    return d.select("county", F.col("polygons").cast("bigint").alias("blocks"), "area", "perimeter", "parts", "holes")


# ---- jobs over the raw tables -------------------------------------------------------------

def _filings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "block_filings")


def run_classify_tech(spark: SparkSession, root: str) -> DataFrame:
    return classify_tech(_filings(spark, root))


def run_blocks_per_tech(spark: SparkSession, root: str) -> DataFrame:
    return blocks_per_tech(_filings(spark, root))


def run_best_speed_per_block(spark: SparkSession, root: str) -> DataFrame:
    return best_speed_per_block(_filings(spark, root))


def run_distinct_offers(spark: SparkSession, root: str) -> DataFrame:
    return distinct_offers(_filings(spark, root))


def run_provider_footprints(spark: SparkSession, root: str) -> DataFrame:
    return provider_footprints(_filings(spark, root))


def run_location_footprints(spark: SparkSession, root: str) -> DataFrame:
    return location_footprints(read_table(spark, root, "bsl_locations"), _filings(spark, root))


def run_footprint_changes(spark: SparkSession, root: str) -> DataFrame:
    return footprint_changes(read_table(spark, root, "filing_snapshots"))


def run_footprint_change_map(spark: SparkSession, root: str) -> DataFrame:
    return footprint_change_map(read_table(spark, root, "filing_snapshots"))


def run_footprint_components(spark: SparkSession, root: str) -> DataFrame:
    return footprint_components(_filings(spark, root))


def run_conform_footprints(spark: SparkSession, root: str, template: DataFrame | None = None) -> DataFrame:
    return conform_footprints(provider_footprints(_filings(spark, root)), template or default_template(spark))


def run_process_filings(spark: SparkSession, root: str, state: str = "AR", date: str = "12.2020",
                        out_root: str | None = None, publish_to: str | None = None,
                        template: DataFrame | None = None) -> DataFrame:
    """The whole job, with its layers stored under ``out_root`` (the warehouse by default).

    Unreadable polygons stay in, so that dissolving fails with the name of their group."""
    return process_filings(_filings(spark, root), template or default_template(spark), state, date, out_root or warehouse_root(spark), publish_to)


def latest_of_all_states(spark: SparkSession, root: str) -> DataFrame:
    """Block filings, and those of the states filed at several dates as of the latest one."""
    snapshots = read_table(spark, root, "filing_snapshots")
    latest = snapshots.join(snapshots.agg(F.max("FilingDate").alias("FilingDate")), "FilingDate", "left_semi")
    filings = _filings(spark, root)
    return filings.unionByName(latest.select(*filings.columns))


def run_publish_by_tech(spark: SparkSession, root: str, datasets: str | None = None, out_root: str | None = None) -> DataFrame:
    """Process every state's filings and put its layers into the datasets, one per technology, that all states share."""
    datasets, out_root = datasets or f"published_{zlib.crc32(root.encode()):08x}", out_root or warehouse_root(spark)
    filings = latest_of_all_states(spark, root)
    for row in filings.select("StateAbbr").distinct().orderBy("StateAbbr").collect():
        own = filings.filter(F.col("StateAbbr") == row.StateAbbr)
        process_filings(own, default_template(spark), row.StateAbbr, out_root=out_root, publish_to=out_root, datasets=datasets)
    return published_layers(spark, datasets)


def run_scan_layers(spark: SparkSession, root: str, suffix: str = "_122020", geometry_type: str | None = None) -> DataFrame:
    """Published layers by the ending of their name and by geometry type. States are published first where none is yet."""
    datasets = f"published_{zlib.crc32(root.encode()):08x}"
    if not all(spark.catalog.tableExists(t) for t in dataset_tables(datasets).values()):
        run_publish_by_tech(spark, root, datasets)
    return scan_layers(spark, datasets, suffix, geometry_type)


def run_read_feature_layer(spark: SparkSession, root: str, quarantine_root: str | None = None) -> DataFrame:
    quarantine_root = quarantine_root or warehouse_root(spark)
    return feature_layer_report(read_feature_layer(spark, table_path(root, "block_filings"), quarantine_root=quarantine_root))


def run_sanitize_name(spark: SparkSession, root: str) -> DataFrame:
    return sanitize_names(_filings(spark, root))


def run_block_competition(spark: SparkSession, root: str) -> DataFrame:
    return block_competition(_filings(spark, root))


def run_footprint_locations(spark: SparkSession, root: str) -> DataFrame:
    return footprint_locations(_filings(spark, root), read_table(spark, root, "bsl_locations"))


def run_approx_blocks_per_provider(spark: SparkSession, root: str) -> DataFrame:
    return approx_blocks_per_provider(_filings(spark, root))


def run_layer_name_clashes(spark: SparkSession, root: str) -> DataFrame:
    return layer_name_clashes(_filings(spark, root))


def run_trade_names_per_filer(spark: SparkSession, root: str) -> DataFrame:
    return trade_names_per_filer(_filings(spark, root))


def run_county_outlines(spark: SparkSession, root: str) -> DataFrame:
    return county_outlines(_filings(spark, root))
