"""Tests for the models: held-out accuracy, target leakage and edge cases."""

from datetime import date
from math import isfinite, log
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from sportello.models import (
    anomalies,
    forecasts,
    imputation,
    propensity,
    recommendations,
    segmentation,
)
from sportello.models.logistic import make_kfold_splits, predict_held_out_probabilities
from sportello.sources.raw import RawLayer
from tests.awkward_bank import generate_edge_case_tables
from tests.support import (
    assert_same_rows,
    run_query,
    collect_rows,
    get_sample_data_path,
    write_bank,
)

# Per classifier: the job, its minimum ROC AUC, and reference SQL for the non-score columns.
CLASSIFIERS = {
    "churn": (
        propensity.run_churn_propensity_model,
        0.70,
        "SELECT cliente_id, stato = 'CHIUSO' FROM clienti",
    ),
    "acceptance": (
        propensity.run_complaint_acceptance_model,
        0.70,
        """
        SELECT reclamo_id, bool_or(esito = 'ACCETTATO') FILTER (esito IN ('ACCETTATO', 'RIFIUTATO'))
        FROM reclami GROUP BY reclamo_id
        """,
    ),
    "inactivity": (
        propensity.run_inactivity_prediction,
        0.85,
        """
        SELECT cliente_id, count(*) FILTER (data_operazione <= '2024-02-29') AS n, count(*) = n
        FROM movimenti JOIN conti USING (conto_id)
        WHERE data_operazione BETWEEN '2023-03-01' AND '2024-08-30' AND cliente_id IS NOT NULL
        GROUP BY cliente_id HAVING n > 0
        """,
    ),
}


def compute_roc_auc(labelled_scores: list[tuple[bool, float]]) -> float:
    """Return the fraction of positive/negative pairs in which the positive row scores higher."""
    labels, scores = map(np.array, zip(*labelled_scores))
    return (scores[labels, None] > scores[None, ~labels]).mean()


@pytest.fixture
def sample() -> str:
    return get_sample_data_path("sf0.01")


@pytest.fixture
def altered(tmp_path):
    """Return a function that writes the edge-case data with one table's matching rows updated."""

    def write_with_overrides(table: str, predicate, **overrides) -> str:
        tables = generate_edge_case_tables()
        tables[table] = [
            {**row, **overrides} if predicate(row) else row for row in tables[table]
        ]
        return write_bank(tmp_path / "-".join(map(str, overrides.values())), **tables)

    return write_with_overrides


@pytest.mark.parametrize("name", CLASSIFIERS)
def test_classifier_meets_min_auc_on_held_out_rows(spark, sample, name):
    job, min_auc, _ = CLASSIFIERS[name]
    labelled_scores = [
        row[-2:] for row in collect_rows(job(spark, sample)) if row[-2] is not None
    ]
    assert compute_roc_auc(labelled_scores) >= min_auc
    positive_rate, mean_score = np.mean(labelled_scores, axis=0)
    assert mean_score == pytest.approx(positive_rate, abs=0.03)


@pytest.mark.parametrize("name", CLASSIFIERS)
def test_classifier_scores_every_edge_case_row(cluster_spark, awkward, name):
    job, _, expected_sql = CLASSIFIERS[name]
    scored_rows = collect_rows(job(cluster_spark, awkward))
    assert_same_rows(
        [row[:-1] for row in scored_rows], run_query(awkward, expected_sql)
    )
    assert all(0 <= row[-1] <= 1 for row in scored_rows)


def test_churn_probability_ignores_the_customers_own_status(spark, altered):
    def predict_probabilities(status: str) -> dict[int, float]:
        source = altered("clienti", lambda row: row["cliente_id"] == 5, stato=status)
        return dict(
            propensity.run_churn_propensity_model(spark, source)
            .drop("churned")
            .collect()
        )

    active_scores = predict_probabilities("ATTIVO")
    churned_scores = predict_probabilities("CHIUSO")
    assert active_scores[5] == pytest.approx(
        churned_scores[5]
    ) and active_scores != pytest.approx(churned_scores)


def test_single_class_input_still_produces_probabilities(spark, tmp_path):
    source = write_bank(
        tmp_path, clienti=[dict(cliente_id=n, stato="ATTIVO") for n in range(30)]
    )
    scores = [
        row[-1]
        for row in collect_rows(propensity.run_churn_propensity_model(spark, source))
    ]
    assert len(scores) == 30 and all(0 < score < 0.1 for score in scores)


def test_inactivity_prediction_has_no_leakage_from_label_window(
    spark, awkward, altered
):
    def is_after_cutoff(row: dict) -> bool:
        return (row["data_operazione"] or date.min) > date(2024, 2, 29)

    def predict_probabilities(source: str) -> dict[int, float]:
        scored_df = propensity.run_inactivity_prediction(spark, source)
        return dict(scored_df.select("cliente_id", "probabilita").collect())

    truncated_source = altered("movimenti", is_after_cutoff, data_operazione=None)
    assert predict_probabilities(awkward) == pytest.approx(
        predict_probabilities(truncated_source)
    )


def test_behaviour_segments_are_compact(spark, sample):
    rows = np.array(collect_rows(segmentation.run_behaviour_segments(spark, sample)))
    shares = rows[:, 1:6]
    clusters = rows[:, 6].astype(int)
    assert set(clusters) == set(range(5))
    centroids = np.array(
        [shares[clusters == cluster].mean(axis=0) for cluster in range(5)]
    )
    distances = ((shares[:, None] - centroids[None]) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == clusters).mean() >= 0.98
    assert ((shares - centroids[clusters]) ** 2).sum() <= 0.45 * len(
        shares
    ) * shares.var(axis=0).sum()


def test_behaviour_shares_match_sql_and_determine_cluster(cluster_spark, awkward):
    rows = collect_rows(segmentation.run_behaviour_segments(cluster_spark, awkward))
    expected_sql = """
        SELECT cliente_id, count(*) FILTER (tipo_operazione = 'ACCREDITO_STIPENDIO') / count(*),
               count(*) FILTER (tipo_operazione = 'PAGAMENTO_CARTA') / count(*),
               count(*) FILTER (tipo_operazione = 'PRELIEVO') / count(*),
               count(*) FILTER (categoria = 'INVESTMENT') / count(*),
               count(*) FILTER (canale IN ('APP', 'WEB')) / count(*)
        FROM movimenti m JOIN conti USING (conto_id)
        WHERE m.stato = 'COMPLETATO' AND data_operazione >= '2023-08-30' AND cliente_id IS NOT NULL
        GROUP BY cliente_id
    """
    assert_same_rows([row[:-1] for row in rows], run_query(awkward, expected_sql))
    assert len({row[1:] for row in rows}) == len({row[1:-1] for row in rows})


def test_behaviour_segments_handle_fewer_distinct_points_than_clusters(spark, tmp_path):
    payment = dict(data_operazione="2024-05-01", stato="COMPLETATO")
    channels = {1: "APP", 2: "WEB", 3: "ATM"}
    source = write_bank(
        tmp_path,
        conti=[dict(conto_id=n, cliente_id=n) for n in channels],
        movimenti=[
            dict(payment, conto_id=n, canale=channel) for n, channel in channels.items()
        ],
    )
    segments_df = segmentation.run_behaviour_segments(spark, source)
    clusters = dict(segments_df.select("cliente_id", "gruppo").collect())
    assert clusters[1] == clusters[2] != clusters[3]


def test_category_imputation_meets_min_held_out_accuracy(spark, sample):
    imputed_rows = collect_rows(imputation.run_transaction_category_fill(spark, sample))
    is_correct = [
        actual == predicted
        for _, actual, predicted, _ in imputed_rows
        if actual is not None
    ]
    assert np.mean(is_correct) >= 0.72


def test_category_imputation_preserves_rows_and_existing_labels(cluster_spark, awkward):
    imputed_rows = collect_rows(
        imputation.run_transaction_category_fill(cluster_spark, awkward)
    )
    raw_rows = run_query(awkward, "SELECT movimento_id, categoria FROM movimenti")
    assert_same_rows([row[:2] for row in imputed_rows], raw_rows)
    assert {row[2] for row in imputed_rows} <= {
        category for _, category in raw_rows
    } - {None}
    assert all(
        final == (predicted if actual is None else actual)
        for _, actual, predicted, final in imputed_rows
    )


def test_category_does_not_leak_across_transaction_versions(spark, tmp_path):
    versions = [dict(movimento_id=1, categoria="FOOD")] * 9 + [dict(movimento_id=1)]
    source = write_bank(tmp_path, movimenti=versions)
    imputed_df = imputation.run_transaction_category_fill(spark, source)
    assert [row.categoria_prevista for row in imputed_df.collect()] == [None] * 10


def test_credit_scores_match_ordinary_least_squares_fit(spark, awkward):
    valid_rows = run_query(
        awkward,
        """
        SELECT cliente_id, score_credito, reddito_annuo, aum, 2024 - year(data_nascita) AS age
        FROM clienti WHERE reddito_annuo > 0 AND aum > 0 AND age BETWEEN 18 AND 110
        """,
    )
    design_matrix = np.array(
        [[1, log(income), log(aum), age] for _, _, income, aum, age in valid_rows]
    )
    scores = np.array([row[1] for row in valid_rows], dtype=float)
    weights, *_ = np.linalg.lstsq(
        design_matrix[~np.isnan(scores)], scores[~np.isnan(scores)]
    )
    fitted = {
        row[0]: float(value) for row, value in zip(valid_rows, design_matrix @ weights)
    }
    expected = [
        (
            customer_id,
            score,
            fitted.get(customer_id),
            fitted.get(customer_id) if score is None else float(score),
        )
        for customer_id, score in run_query(
            awkward, "SELECT cliente_id, score_credito FROM clienti"
        )
    ]
    assert_same_rows(
        collect_rows(imputation.run_credit_score_imputation(spark, awkward)), expected
    )


@pytest.mark.parametrize("assets", [lambda income: 3 * income, lambda income: 777])
def test_credit_scores_are_not_estimated_from_collinear_features(
    spark, tmp_path, assets
):
    rng = Random(5)
    rows = [
        dict(
            cliente_id=income,
            reddito_annuo=income,
            aum=assets(income),
            data_nascita=date(rng.randrange(1950, 2000), 1, 1),
            score_credito=rng.randrange(300, 850),
        )
        for income in rng.sample(range(9_000, 90_000), 40)
    ]
    estimates_df = imputation.run_credit_score_imputation(
        spark, write_bank(tmp_path, clienti=rows)
    )
    assert {row.score_stimato for row in estimates_df.collect()} == {None}


def test_package_recommendations_meet_min_hit_rate(spark, sample):
    recommendations_df = recommendations.run_package_recommendations(spark, sample)
    subscriber_count_sql = """
        SELECT count(*) FROM clienti JOIN pacchetti USING (pacchetto_id)
        WHERE coalesce(data_lancio <= '2024-08-30', true)
    """
    num_hits = recommendations_df.filter("gia_sottoscritto").count()
    assert num_hits >= 0.82 * run_query(sample, subscriber_count_sql)[0][0]


def test_recommendations_fall_back_to_launched_packages_without_subscribers(
    cluster_spark, tmp_path
):
    launch_dates = {
        1: None,
        2: "2024-08-31",
        3: "2024-08-30",
        4: "2020-01-01",
        5: "2020-01-01",
    }
    source = write_bank(
        tmp_path,
        pacchetti=[
            dict(pacchetto_id=package_id, data_lancio=day)
            for package_id, day in launch_dates.items()
        ],
        clienti=[dict(cliente_id=7, pacchetto_id=5)],
    )
    rows = collect_rows(
        recommendations.run_package_recommendations(cluster_spark, source)
    )
    assert sorted(rows) == [(7, 1, 1, False), (7, 2, 3, False), (7, 3, 4, False)]


@pytest.mark.parametrize(("scale", "tolerance"), [("sf0.01", 0.06), ("sf0.1", 0.04)])
def test_volume_backtest_error_is_within_tolerance(spark, scale, tolerance):
    monthly_rows = collect_rows(
        forecasts.run_segment_volume_forecast(spark, get_sample_data_path(scale))
    )
    backtest = [
        (actual, forecast)
        for _, _, actual, forecast in monthly_rows
        if actual is not None
    ]
    total_abs_error = sum(abs(actual - forecast) for actual, forecast in backtest)
    assert total_abs_error <= tolerance * sum(actual for actual, _ in backtest)


def test_volume_backtest_has_no_leakage_from_forecast_horizon(
    cluster_spark, awkward, altered
):
    def is_after_cutoff(row: dict) -> bool:
        return (row["data_operazione"] or date.min) > date(2024, 4, 30)

    full_rows, truncated_rows = (
        collect_rows(forecasts.run_segment_volume_forecast(cluster_spark, source))
        for source in (
            awkward,
            altered("movimenti", is_after_cutoff, stato="ANNULLATO"),
        )
    )
    expected_sql = """
        SELECT segmento, month::DATE, CASE WHEN month < '2024-08-01'
               THEN count(*) FILTER (date_trunc('month', data_operazione) = month) END
        FROM movimenti m JOIN conti USING (conto_id) JOIN clienti USING (cliente_id),
             range(DATE '2024-05-01', DATE '2024-11-01', INTERVAL 1 MONTH) months(month)
        WHERE m.stato = 'COMPLETATO' AND data_operazione <= '2024-07-31'
        GROUP BY segmento, month
    """
    assert_same_rows([row[:3] for row in full_rows], run_query(awkward, expected_sql))
    assert all(isfinite(row[3]) and row[3] >= 0 for row in full_rows + truncated_rows)
    backtest = {row[:2]: row[3] for row in truncated_rows if row[2] is not None}
    assert (
        backtest and backtest.items() <= {row[:2]: row[3] for row in full_rows}.items()
    )


def test_anomaly_scores_are_relative_to_customer_baseline(spark, tmp_path):
    feature_columns = ("tipo_operazione", "canale", "importo", "registrato_il")
    card_payment = dict(
        zip(feature_columns, ("PAGAMENTO_CARTA", "POS", -2, "2024-05-01 08:00")),
        conto_id=1,
    )
    wire = dict(
        zip(feature_columns, ("BONIFICO_OUT", "WEB", -9000, "2024-05-01 03:00")),
        conto_id=2,
    )
    baseline_rows = [card_payment, wire] * 200
    test_rows = [dict(wire, conto_id=1), wire, dict(card_payment, canale="ATM")]
    source = write_bank(
        tmp_path,
        clienti=[dict(cliente_id=n) for n in (1, 2)],
        conti=[dict(conto_id=n, cliente_id=n) for n in (1, 2)],
        movimenti=[
            dict(row, movimento_id=n) for n, row in enumerate(test_rows + baseline_rows)
        ],
    )
    scored_df = anomalies.run_transaction_anomaly_scores(spark, source).orderBy(
        "movimento_id"
    )
    anomalous_wire, normal_wire, anomalous_channel, *normal_rows = scored_df.collect()
    assert anomalous_wire.punteggio > 10 and normal_wire.punteggio == 0
    assert anomalous_channel.motivo == "CANALE"
    assert {(row.punteggio, row.motivo) for row in normal_rows} == {(0, None)}


def test_injected_amount_outliers_get_high_anomaly_scores(spark, sample):
    raw = RawLayer(spark, sample)
    is_outlier = col("movimento_id") % 500 == 0
    inflated_amount = when(is_outlier, col("importo") * 50).otherwise(col("importo"))
    transactions_df = raw.transactions.withColumn("importo", inflated_amount)
    scored_df = anomalies.transaction_anomaly_scores(
        transactions_df, raw.accounts, raw.customers
    )
    assert (
        compute_roc_auc(collect_rows(scored_df.select(is_outlier, "punteggio"))) >= 0.9
    )


def test_every_transaction_of_a_known_customer_gets_an_anomaly_score(
    cluster_spark, awkward
):
    scored_rows = anomalies.run_transaction_anomaly_scores(
        cluster_spark, awkward
    ).collect()
    expected_sql = """
        SELECT movimento_id, conto_id, cliente_id
        FROM movimenti JOIN conti USING (conto_id) JOIN clienti USING (cliente_id)
    """
    assert_same_rows([row[:3] for row in scored_rows], run_query(awkward, expected_sql))
    assert all(isfinite(row.punteggio) and row.punteggio >= 0 for row in scored_rows)


def test_rarest_category_of_high_cardinality_feature_affects_score(spark):
    rows = [(n, f"segment {n % 30}", n % 11 == 0) for n in range(1500)]
    rows += [(n, "rarest", True) for n in range(1500, 1520)]
    examples_df = spark.createDataFrame(rows, "id long, segment string, left boolean")
    scored_df = predict_held_out_probabilities(
        examples_df, "left", ["segment"], make_kfold_splits("id")
    )
    mean_scores = dict(scored_df.groupBy("segment").avg("probabilita").collect())
    assert mean_scores.pop("rarest") > 0.8 and max(mean_scores.values()) < 0.2
