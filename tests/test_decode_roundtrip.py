"""Exact round trip: values encoded by a test ABI encoder decode back unchanged."""

from __future__ import annotations


from hypothesis import given, settings
from hypothesis import strategies as st

from chainfold.plans.index import lazy_index

from .conftest import data_dir
from .encoder import FeedBuilder

UINT256 = st.integers(min_value=0, max_value=2**256 - 1)
ADDRESS = st.binary(min_size=20, max_size=20).map(lambda b: "0x" + b.hex())
BYTES32 = st.binary(min_size=32, max_size=32).map(lambda b: "0x" + b.hex())
# made-up labels, including blanks, combining marks, CJK, emoji and a zero-width space
LABEL = st.text(alphabet=st.characters(codec="utf-8", exclude_categories=("Cs",)), max_size=80)

CASE = st.tuples(BYTES32, ADDRESS, ADDRESS, UINT256, UINT256, UINT256, st.integers(0, 2**16 - 1),
                 ADDRESS, st.lists(st.integers(0, 2**16 - 1), min_size=7, max_size=7), LABEL)


@settings(max_examples=1, deadline=None)
@given(st.lists(CASE, min_size=30, max_size=30))
def test_round_trip(spark, cases):
    b = FeedBuilder(spark, data_dir("sf0.001"))
    chain = 71002
    start = b.start[(chain, "vault_factory")]
    factory = b.fixed[(chain, "vault_factory")]
    want = {}
    for i, (intent_id, recipient, signer, a, out, fee, bps, vault, policy, label) in enumerate(cases):
        block = start + 1 + i
        # every fill needs its vault registered first
        b.emit(chain, block, 0, factory, "vault_factory", "VaultCreated",
               {"vault": vault, "owner": signer, "label": label, "policy": policy, "reserveFloorBps": bps,
                "maxFillBps": bps, "maxExposureBps": bps})
        b.emit(chain, block, 1, vault, "liquidity_vault", "FastFilled",
               {"intentId": intent_id, "recipient": recipient, "signer": signer, "inputAmount": a,
                "outputAmount": out, "feeAmount": fee, "feeBps": bps})
        want[(block, 0)] = {"vault": vault, "owner": signer, "label": label,
                            "policy": "[" + ",".join(f'"{p}"' for p in policy) + "]",
                            "reserveFloorBps": str(bps), "maxFillBps": str(bps), "maxExposureBps": str(bps)}
        want[(block, 1)] = {"intentId": intent_id, "recipient": recipient, "signer": signer, "inputAmount": str(a),
                            "outputAmount": str(out), "feeAmount": str(fee), "feeBps": str(bps)}
    # a vault address repeated across cases is created twice; both logs still decode
    got = {(r.block_number, r.log_index): dict(r.params) for r in lazy_index(spark, b.feed()).tables.events.collect()}
    assert got == want
