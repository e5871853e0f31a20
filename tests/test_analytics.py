"""Test the reports' closed-form formulas against brute force, plus edge cases rare in sample data."""

from decimal import Decimal
from itertools import permutations
from random import Random

import pytest

from sportello.analytics import customer_value, packages, payments
from tests.support import write_bank


def test_gini_matches_pairwise_mean_difference_formula(spark, tmp_path):
    rng = Random(3)
    holdings = [
        rng.choice([1, 1, 50, 50, 70_000, rng.randrange(1, 999)]) for _ in range(205)
    ]
    rows = [
        dict(cliente_id=customer_id, aum=aum)
        for customer_id, aum in enumerate([*holdings, 0, -5, None])
    ]
    source = write_bank(tmp_path, clienti=rows)
    (result,) = customer_value.run_aum_concentration(spark, source).collect()

    total_abs_difference = sum(abs(a - b) for a in holdings for b in holdings)
    assert result.gini == pytest.approx(
        total_abs_difference / (2 * len(holdings) * sum(holdings))
    )
    assert result.quota_top_1 == pytest.approx(
        sum(sorted(holdings)[-3:]) / sum(holdings)
    )
    assert result.quota_top_10 == pytest.approx(
        sum(sorted(holdings)[-21:]) / sum(holdings)
    )


def test_own_transfer_pair_count_equals_maximum_matching(spark, tmp_path):
    rng, accounts, transfers, max_pairs = Random(4), [], [], {}
    for customer_id in range(60):
        account_ids = [customer_id * 10 + index for index in range(3)]
        accounts += [
            dict(conto_id=account_id, cliente_id=customer_id)
            for account_id in account_ids
        ]
        outgoing, incoming = (
            rng.choices(account_ids, [6, 2, 1], k=rng.randint(1, 5)) for _ in range(2)
        )
        transfers += [
            dict(conto_id=a, tipo_operazione="BONIFICO_OUT", importo=-9)
            for a in outgoing
        ]
        transfers += [
            dict(conto_id=a, tipo_operazione="BONIFICO_IN", importo=9) for a in incoming
        ]
        smaller_side, larger_side = sorted([outgoing, incoming], key=len)
        max_pairs[customer_id] = max(
            sum(a != b for a, b in zip(smaller_side, assignment))
            for assignment in permutations(larger_side)
        )
    rows = [
        dict(row, data_operazione="2024-05-01", stato="COMPLETATO") for row in transfers
    ]
    source = write_bank(tmp_path, conti=accounts, movimenti=rows)

    result = payments.run_own_transfer_netting(spark, source).select(
        "cliente_id", "num_giroconti"
    )
    assert dict(result.collect()) == {
        key: pair_count for key, pair_count in max_pairs.items() if pair_count
    }


def test_cashback_avoids_double_rounding(spark, tmp_path):
    # The first cashback is 0.00499999 euros, which would become 0.01 if first rounded to six decimals.
    cases = [("-0.01", "49.9999", "0.00"), ("-1", "0.5", "0.01"), ("1", "0.5", "-0.01")]
    payment = dict(
        data_operazione="2024-05-01",
        stato="COMPLETATO",
        tipo_operazione="PAGAMENTO_CARTA",
    )
    source = write_bank(
        tmp_path,
        pacchetti=[
            dict(pacchetto_id=n, cashback_pct=case[1]) for n, case in enumerate(cases)
        ],
        clienti=[dict(cliente_id=n, pacchetto_id=n) for n in range(len(cases))],
        conti=[dict(conto_id=n, cliente_id=n) for n in range(len(cases))],
        movimenti=[
            dict(payment, conto_id=n, importo=case[0]) for n, case in enumerate(cases)
        ],
    )
    margins = (
        packages.run_package_net_margin(spark, source).orderBy("pacchetto_id").collect()
    )
    assert [row.costo_cashback for row in margins] == [
        Decimal(case[2]) for case in cases
    ]
