"""Symbol directory parsing, and lookups of listed stocks and their names."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapewatch.functions.dates import epoch_micros
from tapewatch.functions.folds import MAX, SUM
from tapewatch.functions.text import parse_csv_fields, is_csv_row, split_leading_fields
from tapewatch.scaling.latest import get_latest_by_key
from tapewatch.scaling.lookup import join_lookup
from tapewatch.scaling.quantiles import estimate_slice_count
from tapewatch.scaling.running import cumulative_aggregates, with_preceding_aggregates
from tapewatch.scaling.sizes import fits_broadcast
from tapewatch.sinks.scratch import materialize

# Fallback for stocks listed without a name.
DEFAULT_STOCK_NAME = "Not Found"

# The fields of a symbol line, in order.
DIRECTORY_FIELDS = ("traded", "symbol", "name", "exchange", "is_fund", "lot_size")

# Maximum number of name versions per stock to collect into a single row.
SHORT_HISTORY_THRESHOLD = 32


def name_or_default(name: Column) -> Column:
    """Return the name, or ``Not Found`` if it is null or empty."""
    return F.when(name != "", name).otherwise(DEFAULT_STOCK_NAME)


def is_name_line(line: Column) -> Column:
    """Check that a line has at least three comma-separated fields, with a stock in the second. Never returns null."""
    return line.isNotNull() & line.rlike(r"\A[^,]*+,[^,]++,")


def parse_name_lines(lines: DataFrame) -> DataFrame:
    """Filter to valid symbol lines and replace ``line`` with its ``stock`` and ``stock_name``.

    Lines are split on every comma, even inside quotes, because published record keys contain names in that form.
    ``parse_directory_entries`` parses the same lines as standard CSV.
    """
    fields = split_leading_fields(F.col("line"), 3)
    parsed_cols = {
        "stock": F.get(fields, 1),
        "stock_name": name_or_default(F.get(fields, 2)),
    }
    return (
        lines.filter(is_name_line(F.col("line"))).withColumns(parsed_cols).drop("line")
    )


def get_current_names(lines: DataFrame) -> DataFrame:
    """Return the ``stock_name`` and ``line_id`` of each stock's latest symbol line."""
    return get_latest_by_key(
        parse_name_lines(lines).select("stock", "stock_name", "line_id"),
        ["stock"],
        ["line_id"],
    )


def with_names(
    quotes: DataFrame, names: DataFrame, keys_like: DataFrame | None = None
) -> DataFrame:
    """Add ``stock_name`` to batch or streaming quotes, dropping the quotes of unlisted stocks."""
    return join_lookup(
        quotes, names.select("stock", "stock_name"), ["stock"], keys_like=keys_like
    )


def filter_listed_stocks(
    quotes: DataFrame, names: DataFrame, keys_like: DataFrame | None = None
) -> DataFrame:
    """Drop the quotes of unlisted stocks."""
    return join_lookup(quotes, names.select("stock"), ["stock"], "left_semi", keys_like)


def with_names_at_arrival(ticks: DataFrame, versions: DataFrame) -> DataFrame:
    """Add ``stock_name`` and ``line_id`` as of each tick's ``received_at``, dropping unmatched ticks.

    ``versions`` has one name per stock and ``received_at``. Nearly all stocks have few versions, which are joined as a
    small array. Skewed stocks use a forward fill, whose cost is the sum of ticks and versions rather than the product.
    """
    if not fits_broadcast(versions):
        versions = materialize(versions)
    skewed_stocks = (
        versions.groupBy("stock")
        .count()
        .filter(F.col("count") > SHORT_HISTORY_THRESHOLD)
        .select("stock")
    )
    if skewed_stocks.isEmpty():
        return _as_of_join_by_array(ticks, versions)
    skewed_stocks = materialize(skewed_stocks)
    non_skewed = _as_of_join_by_array(
        ticks, materialize(join_lookup(versions, skewed_stocks, ["stock"], "left_anti"))
    )
    skewed_ticks, skewed_versions = (
        join_lookup(df, skewed_stocks, ["stock"], "left_semi")
        for df in (ticks, versions)
    )
    return non_skewed.unionByName(
        _as_of_join_by_forward_fill(materialize(skewed_ticks), skewed_versions)
    )


def _as_of_join_by_array(ticks: DataFrame, versions: DataFrame) -> DataFrame:
    valid_to = F.lead("received_at").over(
        Window.partitionBy("stock").orderBy("received_at")
    )
    period = F.struct(
        F.col("received_at").alias("since"), "until", "stock_name", "line_id"
    )
    histories = (
        versions.withColumn("until", valid_to)
        .groupBy("stock")
        .agg(F.collect_list(period).alias("periods"))
    )
    candidates = join_lookup(ticks, histories, ["stock"]).select(
        *ticks.columns, F.inline("periods")
    )
    received_at = F.col("received_at")
    valid_to = F.col("until")
    matched = candidates.filter(
        (F.col("since") <= received_at) & (valid_to.isNull() | (received_at < valid_to))
    )
    return matched.select(*ticks.columns, "stock_name", "line_id")


def _as_of_join_by_forward_fill(ticks: DataFrame, versions: DataFrame) -> DataFrame:
    """Union each stock's name versions and ticks into one timeline, and forward-fill the latest name."""
    names = versions.select(
        "stock",
        "received_at",
        F.struct("received_at", "line_id", "stock_name").alias("name"),
    )
    timeline = ticks.unionByName(names, allowMissingColumns=True)
    timeline = timeline.withColumn("instant", epoch_micros(F.col("received_at")))
    salt = F.pmod(F.xxhash64("tick_id"), F.lit(estimate_slice_count(ticks)))
    names_first_rank = F.when(F.col("name").isNotNull(), 0).otherwise(1 + salt)
    filled = with_preceding_aggregates(
        timeline, ["stock"], "instant", {"name": MAX}, tie_rank=names_first_rank
    )
    matched = filled.filter(F.col("name").isNull() & F.col("earlier_name").isNotNull())
    return matched.select(
        *ticks.columns, "earlier_name.stock_name", "earlier_name.line_id"
    )


def build_name_versions(names: DataFrame) -> DataFrame:
    """Build an SCD Type 2 name history from the output of ``parse_name_lines``.

    Consecutive duplicate names share a version, but reverting to an earlier name starts a new one.
    """
    entries = names.select(
        "stock",
        "line_id",
        "received_at",
        F.struct("line_id", "stock_name").alias("entry"),
    )
    with_previous = with_preceding_aggregates(
        entries, ["stock"], "line_id", {"entry": MAX}
    )
    changes = with_previous.filter(
        ~F.col("entry.stock_name").eqNullSafe(F.col("earlier_entry.stock_name"))
    )
    changes = materialize(
        changes.select("stock", "line_id", "received_at", "entry.stock_name")
    )

    aggregators = {"version_no": SUM}
    numbered = with_preceding_aggregates(
        changes.withColumn("version_no", F.lit(1)), ["stock"], "line_id", aggregators
    )
    version_no = cumulative_aggregates(aggregators)["version_no"].cast("int")
    # Each change opens a new version and closes the previous one.
    bounds = numbered.select(
        "*",
        F.posexplode(F.array(version_no, version_no - 1)).alias("closes", "version"),
    )
    is_start = F.col("closes") == 0
    versions = bounds.groupBy("stock", F.col("version").alias("version_no")).agg(
        F.max(F.when(is_start, F.col("stock_name"))).alias("stock_name"),
        F.max(F.when(is_start, F.col("received_at"))).alias("valid_from"),
        F.max(F.when(~is_start, F.col("received_at"))).alias("valid_to"),
    )
    return versions.filter(F.col("version_no") > 0)


def is_directory_line(line: Column) -> Column:
    """Check that a line is well-formed CSV with all six fields and a stock. Never returns null."""
    has_stock = F.get(parse_csv_fields(line), DIRECTORY_FIELDS.index("symbol")) != ""
    return F.when(is_csv_row(line, len(DIRECTORY_FIELDS)), has_stock).otherwise(False)


def parse_directory_entries(lines: DataFrame) -> DataFrame:
    """Parse each stock's latest well-formed CSV line into a typed directory entry."""
    valid_lines = lines.filter(is_directory_line(F.col("line"))).withColumn(
        "fields", parse_csv_fields(F.col("line"))
    )
    fields = {name: F.get("fields", i) for i, name in enumerate(DIRECTORY_FIELDS)}
    entries = valid_lines.select(
        fields["symbol"].alias("stock"),
        name_or_default(fields["name"]).alias("stock_name"),
        F.nullif(fields["exchange"], F.lit("")).alias("exchange"),
        F.when(fields["is_fund"].isin("Y", "N"), fields["is_fund"] == "Y").alias(
            "is_fund"
        ),
        F.when(
            fields["lot_size"].rlike(r"\A\d{1,9}\z"), fields["lot_size"].try_cast("int")
        ).alias("lot_size"),
        "line_id",
    )
    return get_latest_by_key(entries, ["stock"], ["line_id"]).drop("line_id")
