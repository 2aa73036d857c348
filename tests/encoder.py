"""A minimal ABI log encoder for building made-up test feeds (all values are invented)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

T0 = 1_769_904_000  # block time of the first test block


def word(n: int) -> str:
    return f"{n:064x}"


def address_word(a: str) -> str:
    return "0" * 24 + a[2:].lower()


def encode(sig, values: dict) -> tuple[list[str], str]:
    """topics and data of one event from its catalogue row and parameter values."""
    topics = [sig["topic0"]]
    head, tail = [], []
    static_words = 0
    for ty, ix in zip(sig["param_types"], sig["param_indexed"]):
        if not ix:
            static_words += len(ty.strip("()").split(",")) if ty.startswith("(") else 1
    for name, ty, ix in zip(sig["param_names"], sig["param_types"], sig["param_indexed"]):
        v = values[name]
        if ty == "address":
            w = [address_word(v)]
        elif ty == "bytes32":
            w = [v[2:].rjust(64, "0")]
        elif ty == "bool":
            w = [word(1 if v else 0)]
        elif ty.startswith("uint"):
            w = [word(int(v))]
        elif ty.startswith("("):
            w = [word(int(x)) for x in v]
        elif ty == "string":
            raw = v.encode("utf-8")
            w = [word(32 * static_words)]
            padded = raw.hex().ljust(((len(raw) + 31) // 32) * 64, "0")
            tail = [word(len(raw)), padded]
        else:
            raise ValueError(ty)
        if ix:
            topics.append("0x" + w[0])
        else:
            head.extend(w)
    return topics, "0x" + "".join(head) + "".join(tail)


class FeedBuilder:
    """Collects made-up logs and headers for one or two chains."""

    def __init__(self, spark: SparkSession, config_root: str):
        self.spark = spark
        self.signatures_df = spark.read.parquet(f"{config_root}/event_signatures.parquet")
        self.sigs = {(r.abi_name, r.event_name): r.asDict() for r in self.signatures_df.collect()}
        self.contracts_df = spark.read.parquet(f"{config_root}/watched_contracts.parquet")
        self.fixed = {
            (r.chain_id, r.alias): r.address for r in self.contracts_df.collect() if r.address is not None
        }
        self.start = {(r.chain_id, r.alias): r.start_block for r in self.contracts_df.collect() if r.address}
        self.logs_schema = spark.read.parquet(f"{config_root}/chain_logs.parquet").schema
        self.blocks_schema = spark.read.parquet(f"{config_root}/chain_blocks.parquet").schema
        self.heads_schema = spark.read.parquet(f"{config_root}/chain_heads.parquet").schema
        self.logs: list[tuple] = []
        self.blocks: dict[tuple[int, int], tuple] = {}
        self.counter = 0

    def block_hash(self, chain: int, block: int) -> str:
        return "0x" + f"{chain:08x}{block:016x}".rjust(64, "a")

    def emit(self, chain: int, block: int, log_index: int, address: str, abi: str, event: str, values: dict,
             topics=None, data=None, block_hash=None, removed=False, fetched_delay=30):
        sig = self.sigs[(abi, event)]
        t, d = encode(sig, values)
        topics = t if topics is None else topics
        data = d if data is None else data
        self.counter += 1
        ts = T0 + (block - 1000) * 12
        self.blocks[(chain, block)] = (chain, block, self.block_hash(chain, block), "0x" + "0" * 64, ts,
                                       dt.datetime.fromtimestamp(ts, dt.timezone.utc))
        self.logs.append((
            chain, block, block_hash or self.block_hash(chain, block), log_index, "0x" + f"{self.counter:064x}",
            log_index, address, topics, data, removed, dt.datetime.fromtimestamp(ts + fetched_delay, dt.timezone.utc),
        ))

    def feed(self, heads: list[tuple] | None = None):
        from chainfold.sources.feed import Feed

        s = self.spark
        logs = s.createDataFrame(self.logs, self.logs_schema)
        blocks = s.createDataFrame(list(self.blocks.values()), self.blocks_schema)
        heads_df = s.createDataFrame(heads or [], self.heads_schema)
        return Feed(logs, blocks, heads_df, self.contracts_df, self.signatures_df)
