"""A plain-Python model of the index and views, row by row, used as a brute-force check.

It shares no code with the library: it reads the Parquet inputs with pyarrow and
applies the documented rules directly, so agreement between the two is evidence
that the Spark plans compute what the rules say.
"""

from __future__ import annotations

import re
from collections import defaultdict
from decimal import Decimal

import pyarrow.parquet as pq

REASON_ORDER = ("ORPHANED", "BEFORE_START", "UNKNOWN_EVENT", "MALFORMED")


def load(root: str, name: str) -> list[dict]:
    return pq.read_table(f"{root}/{name}.parquet").to_pylist()


def snake(name: str) -> str:
    return re.sub(r"(?<!^)(?=[A-Z])", "_", name).lower()


def num(text):
    if text is None or len(text) > 38:
        return None
    return Decimal(text)


class Model:
    def __init__(self, root: str):
        self.logs = load(root, "chain_logs")
        self.blocks = load(root, "chain_blocks")
        self.heads = load(root, "chain_heads")
        self.contracts = load(root, "watched_contracts")
        self.sigs = load(root, "event_signatures")
        self.headers = {}
        for b in self.blocks:
            self.headers[(b["chain_id"], b["block_number"])] = (b["block_hash"].lower(), b["block_timestamp"])
        self.fixed = {}
        self.templates = {}
        for c in self.contracts:
            if c["address"]:
                self.fixed[(c["chain_id"], c["address"].lower())] = c
            elif c["factory_alias"]:
                self.templates[c["chain_id"]] = c
        self.events_by_abi = defaultdict(dict)
        for s in self.sigs:
            self.events_by_abi[s["abi_name"]][s["topic0"].lower()] = s
        self._run()

    # -- per-row helpers ------------------------------------------------------------
    def canonical(self, r) -> bool:
        h = self.headers.get((r["chain_id"], r["block_number"]))
        return h is not None and h[0] == r["block_hash"].lower() and not r["removed"]

    @staticmethod
    def head_words(sig) -> tuple[int, bool]:
        n, has_string = 0, False
        for ty, ix in zip(sig["param_types"], sig["param_indexed"]):
            if ix:
                continue
            n += len(ty.strip("()").split(",")) if ty.startswith("(") else 1
            has_string |= ty == "string"
        return n, has_string

    def malformed(self, sig, topics, data) -> bool:
        n_idx = sum(1 for i in sig["param_indexed"] if i)
        if len(topics) != n_idx + 1:
            return True
        if not re.fullmatch(r"0x([0-9a-f]{64})*", data):
            return True
        head, has_string = self.head_words(sig)
        body = data[2:]
        if not has_string:
            return len(body) != 64 * head
        if len(body) < 64 * (head + 1):
            return True
        si = 0
        for ty, ix in zip(sig["param_types"], sig["param_indexed"]):
            if ix:
                continue
            if ty == "string":
                break
            si += len(ty.strip("()").split(",")) if ty.startswith("(") else 1
        if int(body[64 * si: 64 * si + 64], 16) != 32 * head:
            return True
        length = int(body[64 * head: 64 * head + 64], 16)
        return len(body) != 64 * (head + 1) + 64 * ((length + 31) // 32)

    def decode(self, sig, topics, data) -> dict:
        body = data[2:]
        words = [t[2:] for t in topics[1:]]
        head, _ = self.head_words(sig)
        out, ti, di = {}, 0, 0
        for name, ty, ix in zip(sig["param_names"], sig["param_types"], sig["param_indexed"]):
            if ix:
                w = words[ti]
                ti += 1
            else:
                w = body[64 * di: 64 * di + 64]
            if ty == "address":
                out[name] = "0x" + w[-40:]
            elif ty == "bytes32":
                out[name] = "0x" + w
            elif ty == "bool":
                out[name] = "false" if int(w, 16) == 0 else "true"
            elif ty.startswith("uint"):
                out[name] = str(int(w, 16))
            elif ty.startswith("("):
                k = len(ty.strip("()").split(","))
                vals = [str(int(body[64 * (di + j): 64 * (di + j) + 64], 16)) for j in range(k)]
                out[name] = "[" + ",".join(f'"{v}"' for v in vals) + "]"
                di += k - 1
            elif ty == "string":
                length = int(body[64 * head: 64 * head + 64], 16)
                raw = bytes.fromhex(body[64 * (head + 1): 64 * (head + 1) + 2 * length])
                out[name] = raw.decode("utf-8", errors="replace")
            if not ix:
                di += 1
        return out

    # -- the pipeline ---------------------------------------------------------------
    def _run(self) -> None:
        lowered = []
        for r in self.logs:
            l = dict(r)
            l["address"] = r["address"].lower()
            l["topics"] = [t.lower() for t in r["topics"]]
            l["data"] = r["data"].lower()
            l["block_hash"] = r["block_hash"].lower()
            l["transaction_hash"] = r["transaction_hash"].lower()
            l["_canonical"] = self.canonical(r)
            lowered.append(l)
        # registry from accepted factory creations
        reg = {}
        for l in lowered:
            tpl = self.templates.get(l["chain_id"])
            c = self.fixed.get((l["chain_id"], l["address"]))
            if not (tpl and c and c["alias"] == tpl["factory_alias"] and l["_canonical"]):
                continue
            if l["block_number"] < c["start_block"] or not l["topics"]:
                continue
            sig = self.events_by_abi[c["abi_name"]].get(l["topics"][0])
            if sig is None or sig["event_name"] != tpl["factory_event"] or self.malformed(sig, l["topics"], l["data"]):
                continue
            vault = self.decode(sig, l["topics"], l["data"])[tpl["child_param"]].lower()
            key = (l["chain_id"], vault)
            pos = (l["block_number"], l["log_index"], l["transaction_hash"])
            if key not in reg or pos < reg[key]:
                reg[key] = pos
        self.registry = reg
        self.quarantine = []
        accepted = {}
        for l in lowered:
            key = (l["chain_id"], l["address"])
            c = self.fixed.get(key)
            tpl = self.templates.get(l["chain_id"])
            if c is not None:
                alias, abi, start, allowed = c["alias"], c["abi_name"], c["start_block"], None
            elif key in reg and tpl is not None:
                alias, abi, start, allowed = tpl["alias"], tpl["abi_name"], reg[key][0], set(tpl["child_events"])
            else:
                continue
            sig = self.events_by_abi[abi].get(l["topics"][0]) if l["topics"] else None
            if sig is not None and allowed is not None and sig["event_name"] not in allowed:
                sig = None
            if not l["_canonical"]:
                reason = "ORPHANED"
            elif l["block_number"] < start:
                reason = "BEFORE_START"
            elif sig is None:
                reason = "UNKNOWN_EVENT"
            elif self.malformed(sig, l["topics"], l["data"]):
                reason = "MALFORMED"
            else:
                reason = None
            if reason:
                self.quarantine.append((l["chain_id"], l["block_number"], l["log_index"], reason))
                continue
            ident = (l["chain_id"], l["block_number"], l["log_index"])
            accepted[ident] = {
                "table_name": f"{alias}__{snake(sig['event_name'])}",
                "chain_id": l["chain_id"], "block_number": l["block_number"], "log_index": l["log_index"],
                "transaction_hash": l["transaction_hash"], "address": l["address"],
                "params": self.decode(sig, l["topics"], l["data"]),
                "block_timestamp": self.headers[(l["chain_id"], l["block_number"])][1],
            }
        self.events = sorted(accepted.values(), key=lambda e: (e["chain_id"], e["block_number"], e["log_index"]))

    def table(self, name: str) -> list[dict]:
        return [e for e in self.events if e["table_name"] == name]

    # -- views --------------------------------------------------------------------
    def vault_flows(self) -> dict:
        out = {}
        created = self.table("vault_factory__vault_created")
        for vc in created:
            chain, vault = vc["chain_id"], vc["params"]["vault"]
            mine = [e for e in self.events if e["chain_id"] == chain and e["address"] == vault
                    and e["table_name"].startswith("liquidity_vault__")]
            dep = wd = adv = recv = clr = prot = fees = Decimal(0)
            fills, paused, last = 0, None, None
            for e in mine:
                p, t = e["params"], e["table_name"].split("__")[1]
                moved = True
                if t == "deposit":
                    dep += num(p["assets"]) or 0
                elif t == "withdraw":
                    wd += num(p["assets"]) or 0
                elif t == "fast_filled":
                    adv += num(p["outputAmount"]) or 0
                    fills += 1
                elif t == "reimbursement_recorded":
                    recv += num(p["amountReceived"]) or 0
                    clr += num(p["exposureCleared"]) or 0
                elif t == "fees_accrued":
                    prot += num(p["toProtocol"]) or 0
                    a, b = num(p["toProtocol"]), num(p["toLps"])
                    if a is not None and b is not None:
                        fees += a + b
                elif t == "paused_set":
                    paused = p["paused"]
                else:
                    moved = False
                if moved:
                    last = (e["block_number"], e["block_timestamp"])
            out[(chain, vault)] = {
                "liquid_balance": dep - wd - adv + recv, "outstanding_exposure": adv - clr,
                "accrued_protocol_fees": prot, "total_fees_earned": fees, "total_deposited": dep,
                "total_withdrawn": wd, "fill_count": fills, "paused": paused == "true",
                "updated_at_block": last[0] if last else vc["block_number"],
                "updated_at_timestamp": last[1] if last else vc["block_timestamp"],
            }
        return out

    def fills(self) -> dict:
        swaps = defaultdict(list)
        falls = defaultdict(list)
        for e in self.table("liquidity_vault__delivered_via_swap"):
            swaps[(e["chain_id"], e["params"]["intentId"])].append(e)
        for e in self.table("liquidity_vault__swap_fell_back"):
            falls[(e["chain_id"], e["params"]["intentId"])].append(e)
        out = {}
        for e in self.table("liquidity_vault__fast_filled"):
            k = (e["chain_id"], e["params"]["intentId"])
            s, f = swaps.get(k, []), falls.get(k, [])
            via = "SWAP_FALLBACK" if f else "SWAP" if s else "USDC"
            token = s[0]["params"]["tokenOut"] if s else f[0]["params"]["tokenOut"] if f else None
            amt = next((num(x["params"]["amountOut"]) for x in s if num(x["params"]["amountOut"]) is not None), None)
            if amt is None:
                amt = next((num(x["params"]["usdcDelivered"]) for x in f if num(x["params"]["usdcDelivered"]) is not None), None)
            out[(e["chain_id"], f"{e['transaction_hash']}-{e['log_index']}")] = {
                "intent_id": e["params"]["intentId"], "vault": e["address"], "delivered_via": via,
                "token_out": token, "amount_out": amt, "output_amount": num(e["params"]["outputAmount"]),
                "fee_bps": int(e["params"]["feeBps"]), "block_number": e["block_number"], "log_index": e["log_index"],
            }
        return out


def _first(rows):
    return min(rows, key=lambda e: (e["block_number"], e["log_index"])) if rows else None


def settlements(model: Model) -> dict:
    outcomes = {"lp_reimbursed": ("LP_REIMBURSED", "vault", "vault"),
                "recipient_paid_by_fallback": ("RECIPIENT_FALLBACK", "recipient", None),
                "held_for_vault": ("HELD_FOR_VAULT", "vault", "vault")}
    proofs = defaultdict(list)
    for e in model.events:
        if e["table_name"].endswith("__settled_with_proof") and e["table_name"].startswith("settlement_receiver"):
            proofs[(e["chain_id"], e["params"]["intentId"])].append(e)
    out = {}
    for e in model.events:
        alias, _, ev = e["table_name"].partition("__")
        if not alias.startswith("settlement_receiver") or ev not in outcomes:
            continue
        outcome, cp, held = outcomes[ev]
        p = e["params"]
        pr = proofs.get((e["chain_id"], p["intentId"]), [])
        out[(e["chain_id"], f"{e['transaction_hash']}-{e['log_index']}")] = {
            "intent_id": p["intentId"], "outcome": outcome, "counterparty": p[cp],
            "held_for_vault": p[held] if held else None, "amount": num(p["amount"]), "via_proof": bool(pr),
            "cctp_nonce": _first(pr)["params"]["cctpNonce"] if pr else None, "receiver": e["address"],
            "timestamp": e["block_timestamp"],
        }
    return out


def intents(model: Model) -> dict:
    fills = defaultdict(list)
    for e in model.table("liquidity_vault__fast_filled"):
        fills[(e["chain_id"], e["params"]["intentId"])].append(e)
    setts = defaultdict(list)
    for e in model.events:
        alias, _, ev = e["table_name"].partition("__")
        if alias.startswith("settlement_receiver") and ev in ("lp_reimbursed", "recipient_paid_by_fallback", "held_for_vault"):
            setts[(e["chain_id"], e["params"]["intentId"])].append(e)
    out = {}
    for e in model.table("intent_router__intent_created"):
        k = (e["chain_id"], e["params"]["intentId"])
        f, s = _first(fills.get(k, [])), _first(setts.get(k, []))
        out[k] = {
            "fill": f"{f['transaction_hash']}-{f['log_index']}" if f else None,
            "fill_vault": f["address"] if f else None,
            "settlement": f"{s['transaction_hash']}-{s['log_index']}" if s else None,
            "fast_status": "FAST_FILLED" if f else "PENDING", "canonical_status": "SETTLED" if s else "PENDING",
            "amount": num(e["params"]["amount"]), "nonce": e["params"]["nonce"],
            "deadline": Decimal(e["params"]["deadline"]),
        }
    return out


def utilisation(liquid: Decimal, exposure: Decimal) -> tuple[int, str]:
    """(utilisation_bps, tier) by exact fractions."""
    from fractions import Fraction

    capital = liquid + exposure
    if capital <= 0:
        return 0, "BASE"
    r = Fraction(int(exposure) * 10000, int(capital))
    return round(r), r


def vault_fee(policy: list[int], r) -> int:
    base, mid, high, crit, mid_t, high_t, crit_t = policy
    if isinstance(r, str):
        return base
    if r >= crit_t:
        return crit
    if r >= high_t:
        return high
    if r >= mid_t:
        return mid
    return base
