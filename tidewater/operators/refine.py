"""Refinement stages of the device-event model: bronze -> silver -> gold.

Each stage is a projection plus a rule set.  Both work on batch and streaming DataFrames and
need no shuffle: Catalyst fuses the cast, the projection and the rule filters into one stage.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.operators.quality import RuleSpec, apply_rules

SILVER_TABLE = "iot_events_silver"
GOLD_TABLE = "iot_events_gold"
BRONZE_TABLE = "iot_events_bronze"

# Inline rule presets of the device-event pipeline (name -> SQL boolean text).
SILVER_RULES_INLINE = {"valid_id": "id IS NOT NULL AND id > 5"}
GOLD_RULES_INLINE = {"valid_country": "country IS NOT NULL", "drop_if_mexico": "country != 'MX'"}

SILVER_COMMENT = "data cleaned"
GOLD_COMMENT = "data adapted for use case"


def project_silver(bronze: DataFrame, strict: bool = False, carry: tuple[str, ...] = ()) -> DataFrame:
    """``id`` as a 32-bit int, then ``nestedColumn``, ``country`` and ``event_ts`` unchanged.

    By default an id that is outside the int range becomes NULL (``try_cast``), so it fails the
    ``valid_id`` rule instead of aborting the job; ``strict=True`` raises instead.  Columns named in
    ``carry`` follow as they are.
    """
    id_col = F.col("id").cast("int") if strict else F.col("id").try_cast("int")
    return bronze.select(id_col.alias("id"), "nestedColumn", "country", "event_ts", *carry)


def project_gold(silver: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Adds ``exp_id`` = e to the ``id`` as a double (Infinity from id 710 on); no aggregation."""
    return silver.select(
        "id", F.exp(F.col("id")).alias("exp_id"), "nestedColumn", "country", "event_ts", *carry
    )


@dataclass(frozen=True)
class Stage:
    """A named, commented dataset derived from its upstream by a projection and rules."""

    name: str
    layer: str
    upstream: str
    project: Callable[..., DataFrame]
    rules: RuleSpec = field(default_factory=dict)
    comment: str = ""

    def apply(self, upstream_df: DataFrame, rules: RuleSpec | None = None, carry: tuple[str, ...] = ()) -> DataFrame:
        return apply_rules(self.project(upstream_df, carry=carry), self.rules if rules is None else rules)


SILVER_STAGE = Stage(SILVER_TABLE, "silver", BRONZE_TABLE, project_silver, SILVER_RULES_INLINE, SILVER_COMMENT)
GOLD_STAGE = Stage(GOLD_TABLE, "gold", SILVER_TABLE, project_gold, GOLD_RULES_INLINE, GOLD_COMMENT)


def refine_silver(bronze: DataFrame, rules: RuleSpec | None = None) -> DataFrame:
    return SILVER_STAGE.apply(bronze, rules)


def refine_gold(silver: DataFrame, rules: RuleSpec | None = None) -> DataFrame:
    return GOLD_STAGE.apply(silver, rules)
