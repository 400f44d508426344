"""Predict the risk that an active establishment stops being a lead."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, floor, lit, log2

from leadmill.functions.columns import max_aggregates
from leadmill.functions.fields import (
    parse_activity_code,
    extract_division,
    parse_date,
    phone,
)
from leadmill.models.scorecard import Scorecard
from leadmill.operators.evaluation import create_empty_df
from leadmill.operators.joins import lookup_join
from leadmill.operators.months import in_month, list_months
from leadmill.operators.records import (
    filter_active,
    deduplicate_by_max,
    filter_complete_identifiers,
)
from leadmill.schemas import COMPANY_ID_COLUMN

HORIZON_MONTHS = 2
FEATURE_COLUMNS = (
    "age_class",
    "division",
    "porte_empresa",
    "situacao_especial",
    "has_email",
    "has_phone",
)


def backtest(
    establishments: DataFrame, companies: DataFrame, horizon: int = HORIZON_MONTHS
) -> DataFrame:
    """Return each lead's ``risk`` as of ``horizon`` releases ago and its current ``lost`` label."""
    months = list_months(establishments)
    if len(months) <= horizon:
        return create_empty_df(
            establishments.sparkSession, "cnpj string, risk double, lost boolean"
        )
    predictions = predict_closure_risk(
        establishments, companies, months[:-horizon], horizon
    )
    return _with_target_label(predictions, establishments, months[-1]).select(
        "cnpj", "risk", "lost"
    )


def predict_closure_risk(
    establishments: DataFrame,
    companies: DataFrame,
    months: list[str],
    horizon: int = HORIZON_MONTHS,
) -> DataFrame:
    """Predict the ``risk`` that each lead in ``months[-1]`` is lost ``horizon`` releases later.

    The model is trained on the outcomes of the leads from ``horizon`` releases earlier and reads
    no data after ``months[-1]``. ``top_trait`` is the feature that increases the risk most.
    """
    train_month = months[max(len(months) - 1 - horizon, 0)]
    cutoff_month = months[-1]
    train_df = _with_target_label(
        _build_features(establishments, companies, train_month),
        establishments,
        cutoff_month,
    )
    scorecard = Scorecard.fit(train_df, FEATURE_COLUMNS, "lost")
    scored = scorecard.score(_build_features(establishments, companies, cutoff_month))
    return scored.select("cnpj", col("probability").alias("risk"), "top_trait")


def _get_active_leads(establishments: DataFrame, month: str) -> DataFrame:
    return filter_complete_identifiers(filter_active(in_month(establishments, month)))


def _build_features(
    establishments: DataFrame, companies: DataFrame, month: str
) -> DataFrame:
    """Build point-in-time features for each lead in ``month``."""
    active_records = _get_active_leads(establishments, month)
    opened_on = F.min(parse_date("data_inicio_atividade"))
    age_years = datediff(lit(f"{month}-01").try_cast("date"), opened_on) / 365
    leads = active_records.groupBy("cnpj").agg(
        *max_aggregates(COMPANY_ID_COLUMN, "situacao_especial"),
        # Age buckets double in width: under one year, under three, under seven and so on.
        floor(log2(age_years + 1)).alias("age_class"),
        extract_division(F.max(parse_activity_code("cnae_fiscal_principal"))).alias(
            "division"
        ),
        (count("correio_eletronico") > 0).alias("has_email"),
        (count(phone()) > 0).alias("has_phone"),
    )
    company_sizes = deduplicate_by_max(
        in_month(companies, month), [COMPANY_ID_COLUMN], ["porte_empresa"]
    )
    return lookup_join(
        leads, company_sizes, [COMPANY_ID_COLUMN], key_source=active_records
    )


def _with_target_label(
    leads: DataFrame, establishments: DataFrame, month: str
) -> DataFrame:
    still_active = _get_active_leads(establishments, month).select(
        "cnpj", lit(False).alias("lost")
    )
    return leads.join(still_active.distinct(), "cnpj", "left").fillna({"lost": True})
