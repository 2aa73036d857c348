"""Manifest and ABI catalogue, turned into decode layouts and table schemas.

Both inputs are configuration: a few rows per contract and per event, bounded by
the ABIs, never by the data. They are read once on the driver to build the
fixed schemas of the typed tables, and shipped to executors as small broadcast
lookup tables.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chainfold.functions.columns import NUM_TYPE, UINT64_TYPE
from chainfold.sources.values import small_table

TEMPLATE_COLUMNS = ("factory_alias", "factory_event", "child_param", "child_events")

ENVELOPE = T.StructType(
    [
        T.StructField("chain_id", T.LongType()),
        T.StructField("block_number", T.LongType()),
        T.StructField("block_hash", T.StringType()),
        T.StructField("block_timestamp", T.LongType()),
        T.StructField("tx_hash", T.StringType()),
        T.StructField("log_index", T.LongType()),
        T.StructField("address", T.StringType()),
        T.StructField("_seq", T.LongType()),
    ]
)


def snake_case(name: str) -> str:
    """FastFilled -> fast_filled."""
    return re.sub(r"(?<!^)(?=[A-Z])", "_", name).lower()


def is_tuple(abi_type: str) -> bool:
    return abi_type.startswith("(")


def word_width(abi_type: str) -> int:
    """Head words taken by a non-indexed parameter."""
    return len(abi_type.strip("()").split(",")) if is_tuple(abi_type) else 1


@dataclass(frozen=True)
class EventLayout:
    abi_name: str
    event_name: str
    topic0: str
    names: tuple[str, ...]
    types: tuple[str, ...]
    indexed: tuple[bool, ...]
    # Per parameter: index into the log's word array (topic words, then data words).
    slots: tuple[int, ...] = field(default=())
    n_indexed: int = 0
    head_words: int = 0
    string_slot: int = -1

    @classmethod
    def build(cls, abi_name, event_name, topic0, names, types, indexed) -> "EventLayout":
        n_indexed = sum(1 for i in indexed if i)
        slots, topic_pos, head = [], 0, 0
        string_slot = -1
        for abi_type, is_indexed in zip(types, indexed):
            if is_indexed:
                slots.append(topic_pos)
                topic_pos += 1
            else:
                slots.append(n_indexed + head)
                if abi_type == "string":
                    string_slot = n_indexed + head
                head += word_width(abi_type)
        return cls(
            abi_name, event_name, topic0.lower(), tuple(names), tuple(types), tuple(indexed),
            tuple(slots), n_indexed, head, string_slot,
        )

    @property
    def data_words(self) -> int:
        """Words read from data: the head, plus the length word of a string."""
        return self.head_words + (1 if self.string_slot >= 0 else 0)


def typed_column_specs(names, types) -> list[tuple[str, str, T.DataType]]:
    """(output column, source parameter, Spark type) of a typed table's parameter columns."""
    out = []
    for name, abi_type in zip(names, types):
        if abi_type == "uint256":
            out.append((name, name, T.StringType()))
            out.append((f"{name}_dec", name, T.DecimalType(38, 0)))
        elif abi_type in ("uint8", "uint16"):
            out.append((name, name, T.LongType()))
        elif abi_type == "uint64":
            out.append((name, name, T.DecimalType(20, 0)))
        else:
            out.append((name, name, T.StringType()))
    return out


@dataclass(frozen=True)
class TableSpec:
    """One typed event table: `alias__event` with the envelope and the event's parameters."""

    alias: str
    abi_name: str
    event_name: str
    names: tuple[str, ...]
    types: tuple[str, ...]

    @property
    def name(self) -> str:
        return f"{self.alias}__{snake_case(self.event_name)}"

    @property
    def schema(self) -> T.StructType:
        fields = list(ENVELOPE.fields)
        fields += [T.StructField(c, t) for c, _, t in typed_column_specs(self.names, self.types)]
        return T.StructType(fields)

    def typed_columns(self, params: str = "params") -> list:
        """Columns of the typed table computed from a decoded `params` map."""
        cols = []
        for out, src, dtype in typed_column_specs(self.names, self.types):
            raw = F.col(params)[src]
            if isinstance(dtype, T.DecimalType):
                cast = NUM_TYPE if dtype.precision == 38 else UINT64_TYPE
                cols.append(raw.try_cast(cast).alias(out))
            elif isinstance(dtype, T.LongType):
                cols.append(raw.try_cast("bigint").alias(out))
            else:
                cols.append(raw.alias(out))
        return cols


@dataclass(frozen=True)
class Catalogue:
    """Everything the index needs to know about contracts and events, as plain values."""

    layouts: tuple[EventLayout, ...]
    fixed: tuple[tuple[int, str, str, str, int], ...]  # chain_id, alias, abi_name, address, start_block
    templates: tuple[tuple[int, str, str, str, str, str, tuple[str, ...]], ...]
    # chain_id, alias, abi_name, factory_alias, factory_event, child_param, child_events

    @classmethod
    def load(cls, contracts: DataFrame, signatures: DataFrame) -> "Catalogue":
        sig_rows, con_rows = signatures.collect(), contracts.collect()
        layouts = tuple(
            sorted(
                (
                    EventLayout.build(
                        r.abi_name, r.event_name, r.topic0, r.param_names, r.param_types, r.param_indexed
                    )
                    for r in sig_rows
                ),
                key=lambda l: (l.abi_name, l.event_name),
            )
        )
        fixed, templates = set(), set()
        for r in con_rows:
            if r.address is not None:
                fixed.add((int(r.chain_id), r.alias, r.abi_name, r.address.lower(), r.start_block))
            elif r.factory_alias is not None:
                templates.add(
                    (
                        int(r.chain_id), r.alias, r.abi_name, r.factory_alias, r.factory_event,
                        r.child_param, tuple(r.child_events or ()),
                    )
                )
        return cls(layouts, tuple(sorted(fixed)), tuple(sorted(templates)))

    # ---- lookups -------------------------------------------------------------
    def chains(self) -> list[int]:
        return sorted({f[0] for f in self.fixed} | {t[0] for t in self.templates})

    def events_of(self, abi_name: str) -> list[EventLayout]:
        return [l for l in self.layouts if l.abi_name == abi_name]

    def layout(self, abi_name: str, event_name: str) -> EventLayout:
        for l in self.layouts:
            if l.abi_name == abi_name and l.event_name == event_name:
                return l
        raise KeyError(f"{abi_name}.{event_name}")

    def table_specs(self) -> list[TableSpec]:
        """One table per (alias, event of its ABI); a template's children share theirs."""
        specs: dict[str, TableSpec] = {}
        for _, alias, abi, _, _ in self.fixed:
            for l in self.events_of(abi):
                spec = TableSpec(alias, abi, l.event_name, l.names, l.types)
                specs[spec.name] = spec
        for _, alias, abi, _, _, _, child_events in self.templates:
            for l in self.events_of(abi):
                if l.event_name in child_events:
                    spec = TableSpec(alias, abi, l.event_name, l.names, l.types)
                    specs[spec.name] = spec
        return [specs[k] for k in sorted(specs)]

    def spec(self, table_name: str) -> TableSpec:
        for s in self.table_specs():
            if s.name == table_name:
                return s
        raise KeyError(f"no event table named {table_name!r}")

    def alias_of_abi(self, abi_name: str) -> list[str]:
        return sorted({f[1] for f in self.fixed if f[2] == abi_name} | {t[1] for t in self.templates if t[2] == abi_name})

    # ---- small broadcastable frames ---------------------------------------------
    def layouts_frame(self, spark: SparkSession) -> DataFrame:
        rows = [
            (
                l.abi_name, l.event_name, snake_case(l.event_name), l.topic0, list(l.names), list(l.types),
                list(l.slots), l.n_indexed, l.head_words, l.data_words, l.string_slot,
            )
            for l in self.layouts
        ]
        schema = (
            "abi_name string, event_name string, event_snake string, topic0 string, "
            "param_names array<string>, param_types array<string>, param_slots array<int>, "
            "n_indexed int, head_words int, data_words int, string_slot int"
        )
        return F.broadcast(small_table(spark, rows, schema))

    def fixed_frame(self, spark: SparkSession) -> DataFrame:
        schema = "chain_id bigint, alias string, abi_name string, address string, start_block bigint"
        return F.broadcast(small_table(spark, list(self.fixed), schema))

    def templates_frame(self, spark: SparkSession) -> DataFrame:
        schema = (
            "chain_id bigint, alias string, abi_name string, factory_alias string, "
            "factory_event string, child_param string, child_events array<string>"
        )
        return F.broadcast(small_table(spark, [(*t[:6], list(t[6])) for t in self.templates], schema))

    def chains_frame(self, spark: SparkSession) -> DataFrame:
        return F.broadcast(small_table(spark, [(c,) for c in self.chains()], "chain_id bigint"))
