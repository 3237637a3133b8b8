"""Transformations that flatten the reward tiers in campaign documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.documents import verbatim
from quayside.documents.collection import get_latest_documents
from quayside.documents.projection import DOCUMENT, encode_documents, project_documents
from quayside.documents.selection import Selection
from quayside.functions.json_values import (
    as_integer,
    as_number,
    as_string,
    get_nested_field,
)

CAMPAIGN_FIELDS = ("campaign_id", "cis_id", "campaign_name")
TIER_FIELDS = (
    "tier_id",
    "tier_name",
    "start_progress",
    "end_progress",
    "unit",
    "point_amount",
    "group_id",
    "remain",
)


def leading_tiers(selection: Selection) -> Selection:
    """Flatten tier fields into the campaign, taking each from the first object in ``tiers`` that contains it."""
    top_level_fields = verbatim.select_members(
        F.col(DOCUMENT), ["_id", *CAMPAIGN_FIELDS, "tiers"]
    )
    tiers = verbatim.elements(verbatim.get_member(F.col("top"), "tiers"))
    encoded_df = encode_documents(selection.rows).withColumn("top", top_level_fields)
    encoded_df = encoded_df.withColumn(
        "tiers",
        F.transform(tiers, lambda tier: verbatim.select_members(tier, TIER_FIELDS)),
    )

    def get_first_tier_value(name: str) -> Column:
        return F.get(F.array_compact(verbatim.get_member(F.col("tiers"), name)), 0)

    object_id = verbatim.select_members(
        verbatim.get_member(F.col("top"), "_id"), ["$oid"]
    )
    fields = {
        "doc_id": verbatim.string_or_null(verbatim.get_member(object_id, "$oid")),
        **{name: verbatim.get_member(F.col("top"), name) for name in CAMPAIGN_FIELDS},
        **{f"tier_{name}": get_first_tier_value(name) for name in TIER_FIELDS},
    }
    return Selection(project_documents(encoded_df, fields), list(fields))


def explode_tiers(collection_df: DataFrame) -> DataFrame:
    """Return one typed row per tier in each campaign's latest version. Values of the wrong type become null."""
    doc, tier = F.col("doc"), F.col("tier")
    campaigns_df = get_latest_documents(
        collection_df,
        as_string(get_nested_field(doc, "campaign_id")).alias("campaign_id"),
        get_nested_field(doc, "tiers").alias("tiers"),
    )
    exploded_df = campaigns_df.select(
        "*",
        F.posexplode(F.col("tiers").try_cast("array<variant>")).alias(
            "tier_no", "tier"
        ),
    )
    is_object = tier.try_cast("struct<tier_id: variant>").isNotNull()
    return exploded_df.filter(is_object).select(
        "doc_id",
        "tier_no",
        "campaign_id",
        *(
            as_string(get_nested_field(tier, name)).alias(name)
            for name in ("tier_id", "tier_name")
        ),
        *(
            as_integer(get_nested_field(tier, name)).alias(name)
            for name in ("start_progress", "end_progress")
        ),
        as_number(get_nested_field(tier, "point_amount"), "decimal(18,2)").alias(
            "point_amount"
        ),
        as_integer(get_nested_field(tier, "remain")).alias("remain"),
    )
