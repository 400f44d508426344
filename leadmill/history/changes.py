"""Change data feed and SCD Type 2 validity ranges derived from the monthly snapshots.

A lead has at most one row per month, so window partitions by ``cnpj`` stay small regardless of
data skew across companies, locations and activities.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count_if,
    from_json,
    lag,
    lead,
    lit,
    struct,
    to_json,
    when,
)

from leadmill.functions.columns import concat_flag_names
from leadmill.functions.identifiers import extract_company_id
from leadmill.operators.joins import lookup_join
from leadmill.operators.months import (
    in_month,
    list_months,
    month_index,
    month_over_month,
    get_latest_month,
)
from leadmill.schemas import (
    COMPANY_ID_COLUMN,
    DESCRIPTIVE_COLUMNS,
    MONTH_COLUMN,
    SNAPSHOT_COLUMNS,
)


def build_change_feed(history: DataFrame) -> DataFrame:
    """Return the leads ``added``, ``removed`` and ``changed`` in each month after the first.

    Applying the feed to the oldest snapshot reproduces every later one.
    """
    before, after = col("before"), col("after")
    change_kind = (
        when(before.isNull(), "added")
        .when(after.isNull(), "removed")
        .otherwise("changed")
    )
    indexed_columns = list(enumerate(DESCRIPTIVE_COLUMNS))
    changed_columns = concat_flag_names(
        {name: ~before[i].eqNullSafe(after[i]) for i, name in indexed_columns}
    )
    serialized = _serialize_string_array(array(*DESCRIPTIVE_COLUMNS))
    return (
        month_over_month(
            history.withColumns(serialized),
            "cnpj",
            list(serialized),
            list_months(history),
        )
        .filter(~before.eqNullSafe(after))
        .withColumns(
            {
                "before": _deserialize_string_array(before),
                "after": _deserialize_string_array(after),
            }
        )
        .select(
            "cnpj",
            *[coalesce(after, before)[i].alias(name) for i, name in indexed_columns],
            MONTH_COLUMN,
            change_kind.alias("change_kind"),
            when(change_kind == "changed", changed_columns).alias("changed_columns"),
        )
    )


def _serialize_string_array(array_col: Column) -> dict[str, Column]:
    """Serialize a string array into columns that preserve equality and reduce shuffle size.

    Spark stores an eight-byte offset and length plus padding for each string in a row, roughly
    doubling the size of short strings. JSON adds only three bytes per string, but it would alter
    invalid UTF-8, so arrays containing any are left unserialized.
    """
    is_valid_utf8 = F.is_valid_utf8(concat_ws(" ", array_col))
    return {
        "json": when(is_valid_utf8, to_json(array_col)),
        "verbatim": when(~is_valid_utf8, array_col),
    }


def _deserialize_string_array(serialized: Column) -> Column:
    return coalesce(
        from_json(serialized["json"], "array<string>"), serialized["verbatim"]
    )


def build_validity_ranges(history: DataFrame) -> DataFrame:
    """Return one row per range of consecutive months in which a lead is present and unchanged."""
    months = list_months(history)
    cnpj_window = Window.partitionBy("cnpj").orderBy("number")
    month_no, attrs = col("number"), col("lead")
    is_same_range = (lag(month_no).over(cnpj_window) == month_no - 1) & (
        lag(attrs).over(cnpj_window) == attrs
    )
    is_range_start = col("starts")
    snapshots = history.select(
        "cnpj",
        MONTH_COLUMN,
        month_index(months).alias("number"),
        struct(*DESCRIPTIVE_COLUMNS).alias("lead"),
    )
    return (
        snapshots.withColumn("starts", ~is_same_range.eqNullSafe(True))
        .select(
            "cnpj",
            "lead",
            F.max(when(is_range_start, col(MONTH_COLUMN)))
            .over(cnpj_window)
            .alias("valid_from"),
            col(MONTH_COLUMN).alias("valid_to"),
            count_if(is_range_start).over(cnpj_window).cast("int").alias("version_no"),
            (month_no == len(months)).alias("is_current"),
            lead(is_range_start, default=True).over(cnpj_window).alias("ends"),
        )
        .filter("ends")
        .select("cnpj", "lead.*", "valid_from", "valid_to", "version_no", "is_current")
    )


def find_new_leads(history: DataFrame) -> DataFrame:
    """Return leads first seen in the latest month, flagging those whose company is also new."""
    latest_month = get_latest_month(history)
    prior_leads = history.filter(col(MONTH_COLUMN) < latest_month).select("cnpj")
    known_companies = prior_leads.select(
        extract_company_id().alias(COMPANY_ID_COLUMN), lit(True).alias("known")
    )
    current_leads = in_month(history, latest_month).withColumn(
        COMPANY_ID_COLUMN, extract_company_id()
    )
    new_leads = current_leads.join(prior_leads, "cnpj", "left_anti")
    return lookup_join(
        new_leads,
        known_companies.distinct(),
        [COMPANY_ID_COLUMN],
        key_source=current_leads,
    ).select(*SNAPSHOT_COLUMNS, col("known").isNull().alias("is_new_company"))
