"""Extract categorical features that describe how a message is damaged."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from fixlake.dictionary.protocols import Protocols
from fixlake.functions import wire
from fixlake.operators.columns import compute_once
from fixlake.operators.decode import FAULTS, decode

# Possible values of each feature. Their cardinalities bound the size of every signature table.
DAMAGE_FEATURES = {
    "verdict": (*FAULTS, "VALID", "NOT_LIVE"),
    "opening": ("header", "late_header", "no_header"),
    "ending": ("checksum", "stand_in", "mid_field", "other_field"),
    "length": ("short", "exact", "long", "unstated"),
    "oddity": ("custom_tag", "raw_data", "two_messages", "none"),
}
MAX_SIGNATURES = math.prod(len(values) for values in DAMAGE_FEATURES.values())


def with_damage_features(records: DataFrame, protocols: Protocols) -> DataFrame:
    """Add the :data:`DAMAGE_FEATURES` columns, which depend only on the message and its exchange."""
    not_live = f"fault = 'UNKNOWN_MSGTYPE' AND NOT {protocols.covers()}"
    unknown_tag = "regexp_extract(detail, '[0-9]+', 0)"
    length_diff = (
        f"{wire.actual_length('fix_message')} - {wire.declared_length('fix_message')}"
    )
    return compute_once(
        decode(records, protocols),
        verdict=f"IF({not_live}, 'NOT_LIVE', coalesce(fault, 'VALID'))",
        opening="""CASE
            WHEN startswith(fix_message, '8=') THEN 'header'
            WHEN contains(fix_message, '8=FIX') THEN 'late_header'
            ELSE 'no_header' END""",
        ending=rf"""CASE
            WHEN fix_message RLIKE r'\x0110=[^\x01]*\x01\z' THEN 'checksum'
            WHEN {wire.detect_substitute_delimiter("fix_message")} IS NOT NULL THEN 'stand_in'
            WHEN endswith(fix_message, {wire.SOH}) THEN 'other_field'
            ELSE 'mid_field' END""",
        length=f"coalesce(elt(int(sign({length_diff})) + 2, 'short', 'exact', 'long'), 'unstated')",
        oddity=f"""CASE
            WHEN fault = 'UNKNOWN_TAG' AND {wire.is_custom(unknown_tag)} THEN 'custom_tag'
            WHEN contains(fix_message, concat({wire.SOH}, '8=FIX')) THEN 'two_messages'
            WHEN contains(fix_message, concat({wire.SOH}, '96=')) THEN 'raw_data'
            ELSE 'none' END""",
    ).drop("fault", "detail", "msg_type")


def one_hot_encode_features(verdict_weight: float = 1.0) -> Column:
    """One-hot encode the damage features as an array, scaling the verdict by ``verdict_weight``."""
    indicators = (
        f"IF({feature} = '{value}', {verdict_weight if feature == 'verdict' else 1.0}D, 0D)"
        for feature, values in DAMAGE_FEATURES.items()
        for value in values
    )
    return expr(f"array({', '.join(indicators)})")
