"""Deep feature synthesis: stack aggregates along the keys between tables.

Tables form a graph of one-to-many relationships (applicant <- bureau credit
<- bureau month; applicant <- earlier application <- its balances and
payments). A table may have several parents: a payment reaches its applicant
through its loan and directly, so that payments of loans without an earlier
application count too. At depth 1 every numeric column of a child table is aggregated per
parent key with each primitive; at depth 2 the child's own depth-1 features
are aggregated again, e.g. the mean over an applicant's credits of each
credit's maximum month. This is the Deep Feature Synthesis scheme of Kanter
and Veeramachaneni (2015) written as Spark aggregations and joins: every
level is a ``groupBy`` on the parent key (partial aggregation first) and a
join on that key, so nothing is collected and the work grows with the tables.

Feature names read ``child__agg__column`` and nest for depth 2, e.g.
``bureau__mean__bureau_balance__max__MONTHS_BALANCE``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.functions.expressions import is_numeric, nan_to_null


@dataclass(frozen=True)
class Relationship:
    child: str
    child_key: str  # column of the child naming its parent
    parent: str


@dataclass(frozen=True)
class Entity:
    name: str
    key: str


CREDIT_ENTITIES = (
    Entity("application", "SK_ID_CURR"),
    Entity("bureau", "SK_ID_BUREAU"),
    Entity("bureau_balance", ""),
    Entity("previous_application", "SK_ID_PREV"),
    Entity("pos_cash_balance", ""),
    Entity("credit_card_balance", ""),
    Entity("installments_payments", ""),
)
CREDIT_RELATIONSHIPS = (
    Relationship("bureau", "SK_ID_CURR", "application"),
    Relationship("bureau_balance", "SK_ID_BUREAU", "bureau"),
    Relationship("previous_application", "SK_ID_CURR", "application"),
    Relationship("pos_cash_balance", "SK_ID_PREV", "previous_application"),
    Relationship("credit_card_balance", "SK_ID_PREV", "previous_application"),
    Relationship("installments_payments", "SK_ID_PREV", "previous_application"),
    Relationship("pos_cash_balance", "SK_ID_CURR", "application"),
    Relationship("credit_card_balance", "SK_ID_CURR", "application"),
    Relationship("installments_payments", "SK_ID_CURR", "application"),
)
PRIMITIVES = ("mean", "max", "min")
STACKED_PRIMITIVES = ("mean", "max")

_AGG = {"mean": F.avg, "max": F.max, "min": F.min, "sum": F.sum, "std": F.stddev_samp}


def _value_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if is_numeric(f.dataType) and not f.name.startswith("SK_ID_")]


def _features_of(
    name: str,
    tables: dict[str, DataFrame],
    entities: dict[str, Entity],
    relationships: Sequence[Relationship],
    depth: int,
    primitives: Sequence[str],
    stacked: Sequence[str],
) -> tuple[DataFrame, list[str]]:
    """The entity's rows keyed by its key, with its own values and the
    aggregates of its children (to ``depth``). Returns the frame and the
    names of its numeric features."""
    entity = entities[name]
    df = tables[name]
    own = _value_columns(df)
    frame = df.select(entity.key, *[nan_to_null(F.col(c)).alias(c) if dict(df.dtypes)[c] in ("double", "float") else F.col(c) for c in own])
    feats = list(own)
    if depth == 0:
        return frame, feats
    for rel in relationships:
        if rel.parent != name:
            continue
        child_frame, child_feats, = _child_rows(rel, tables, entities, relationships, depth - 1, primitives, stacked)
        child_is_stacked = set(child_feats) - set(_value_columns(tables[rel.child]))
        aggs = [F.count(F.lit(1)).alias(f"{rel.child}__count")]
        for c in child_feats:
            prims = stacked if c in child_is_stacked else primitives
            for p in prims:
                aggs.append(_AGG[p](F.col(c)).alias(f"{rel.child}__{p}__{c}"))
        grouped = child_frame.where(F.col(rel.child_key).isNotNull()).groupBy(rel.child_key).agg(*aggs)
        grouped = grouped.withColumnRenamed(rel.child_key, entity.key) if rel.child_key != entity.key else grouped
        frame = frame.join(grouped, entity.key, "left")
        feats += [c for c in grouped.columns if c != entity.key]
    return frame, feats


def _child_rows(
    rel: Relationship,
    tables: dict[str, DataFrame],
    entities: dict[str, Entity],
    relationships: Sequence[Relationship],
    depth: int,
    primitives: Sequence[str],
    stacked: Sequence[str],
) -> tuple[DataFrame, list[str]]:
    """Rows of the child with its parent key, its values and (with depth left)
    its own children's aggregates."""
    child = entities[rel.child]
    df = tables[rel.child]
    if child.key and depth > 0:
        frame, feats = _features_of(rel.child, tables, entities, relationships, depth, primitives, stacked)
        link = df.select(child.key, rel.child_key).where(F.col(child.key).isNotNull()).groupBy(child.key).agg(
            F.min(rel.child_key).alias(rel.child_key)
        )
        return frame.join(link, child.key, "inner"), feats
    own = _value_columns(df)
    cols = [nan_to_null(F.col(c)).alias(c) if dict(df.dtypes)[c] in ("double", "float") else F.col(c) for c in own]
    return df.select(rel.child_key, *cols), own


def synthesize_features(
    tables: dict[str, DataFrame],
    target: str = "application",
    entities: Sequence[Entity] = CREDIT_ENTITIES,
    relationships: Sequence[Relationship] = CREDIT_RELATIONSHIPS,
    depth: int = 2,
    primitives: Sequence[str] = PRIMITIVES,
    stacked: Sequence[str] = STACKED_PRIMITIVES,
) -> DataFrame:
    """One row per ``target`` key with the synthesized aggregate features only."""
    ents = {e.name: e for e in entities}
    frame, _ = _features_of(target, tables, ents, relationships, depth, primitives, stacked)
    own = set(_value_columns(tables[target]))
    return frame.select(*[c for c in frame.columns if c not in own])
