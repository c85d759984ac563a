"""Test the models against simple baselines on held-out months and on cases with known results."""

import random
from datetime import date
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from tenurebook.functions.months import MonthRange
from tenurebook.models.agent_outlook import agent_attrition_model, next_month_deal_model
from tenurebook.models.band_cuts import with_optimal_bands
from tenurebook.models.forecast import city_deal_forecast
from tenurebook.models.rehires import rehire_identity_linking, returner_band_corrections
from tenurebook.models.specialisation import (
    SHARE_COLUMNS,
    agent_specialisation_clusters,
)
from tenurebook.plans.periods import history_range
from tests.awkward import generate_edge_case_tables
from tests.comparing import assert_same_table, query_shared_relations, to_tuples
from tests.rows import (
    NOVEMBER_CLOSE_DATE,
    DECEMBER,
    NOVEMBER,
    OCTOBER,
    SEPTEMBER,
    deal,
    employee,
    values,
)

HISTORY = history_range(NOVEMBER_CLOSE_DATE)

# SQL for each model's labelled examples, including the score of the baseline it must outperform.
EXAMPLES = {
    next_month_deal_model: """
        SELECT m.date_slice, m.rieltor_id, later.active IS TRUE AS actual, m.volume AS baseline
        FROM agent_months AS m
        LEFT JOIN agent_months AS later
            ON later.rieltor_id = m.rieltor_id
            AND later.date_slice = m.date_slice + INTERVAL 1 MONTH
    """,
    agent_attrition_model: """
        SELECT
            a.date_slice, a.rieltor_id, count(later.period) = 0 AS actual,
            -coalesce(max(a.experience_ten_days), 0) AS baseline
        FROM sales_agents AS a
        LEFT JOIN snapshots AS later
            ON later.employee_id = a.rieltor_id AND later.period = a.date_slice + INTERVAL 3 MONTH
        GROUP BY ALL
    """,
}
SCORED_MONTH = {next_month_deal_model: OCTOBER, agent_attrition_model: SEPTEMBER}
LAST_TRAINING_MONTH = {
    next_month_deal_model: SEPTEMBER,
    agent_attrition_model: date(2025, 6, 1),
}
TENURE_TOTALS = "measure string, tenure int, cases long, hits long"


def area_under_curve(scores, labels):
    n_pos = labels.sum()
    return (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * (~labels).sum()
    )


@pytest.mark.parametrize("folder", ["sample_dir", "large_sample_dir"])
@pytest.mark.parametrize("model", EXAMPLES)
def test_predictions_outperform_baselines(spark, request, model, folder):
    data_dir = request.getfixturevalue(folder)
    examples = query_shared_relations(data_dir, EXAMPLES[model]).to_pandas()
    base_rate = examples[
        examples.date_slice <= LAST_TRAINING_MONTH[model]
    ].actual.mean()
    holdout = examples[examples.date_slice == SCORED_MONTH[model]]
    predictions = model(spark, data_dir).toArrow().to_pandas()
    scored = holdout.merge(predictions, on=["rieltor_id", "actual"])
    assert len(scored) == len(holdout) == len(predictions)
    assert scored.probability.between(0, 1).all()
    labels = scored.actual
    assert area_under_curve(scored.probability, labels) > area_under_curve(
        scored.baseline, labels
    )
    assert ((scored.probability - labels) ** 2).mean() < (
        (base_rate - labels) ** 2
    ).mean()


@pytest.mark.parametrize("model", EXAMPLES)
def test_future_data_determines_labels_without_leaking_into_predictions(
    spark, data_with, model
):
    tables = generate_edge_case_tables(seed=3)
    month = SCORED_MONTH[model]
    data_dir = data_with(**tables)
    result_df = model(spark, data_dir)
    labels_sql = f"SELECT rieltor_id, actual FROM ({EXAMPLES[model]}) WHERE date_slice = '{month}'"
    assert_same_table(
        result_df.drop("probability"), query_shared_relations(data_dir, labels_sql)
    )

    date_columns = {
        "employees": "period",
        "deals": "date_deal_findep",
        "interregional_commissions": "date_close_month",
    }
    past_tables = {
        name: [
            row
            for row in tables[name]
            if row[col] and str(row[col])[:7] <= str(month)[:7]
        ]
        for name, col in date_columns.items()
    }
    expected = dict(
        values(model(spark, data_with(**past_tables)), "rieltor_id", "probability")
    )
    assert dict(values(result_df, "rieltor_id", "probability")) == pytest.approx(
        expected, abs=1e-9
    )


@pytest.mark.parametrize(
    ("months", "probability"), [([OCTOBER], 0.5), ([SEPTEMBER, OCTOBER], 0)]
)
def test_predictions_with_empty_or_single_class_training_set(
    spark, data_with, months, probability
):
    data_dir = data_with(employees=[employee(1, month) for month in months])
    assert values(next_month_deal_model(spark, data_dir)) == [(1, probability, False)]


@pytest.mark.parametrize("folder", ["sample_dir", "large_sample_dir"])
def test_forecast_outperforms_naive_baseline(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    counts = query_shared_relations(
        data_dir,
        "SELECT city_name, date_slice, count(*) AS deals "
        "FROM strict_facts SEMI JOIN cities USING (city_name) GROUP BY ALL",
    )
    counts = {
        (city, month): deal_count for city, month, deal_count in to_tuples(counts)
    }
    cities = sorted(
        {city for city, month in counts if HISTORY.first <= month <= SEPTEMBER}
    )
    keys = [(city, month) for city in cities for month in (OCTOBER, NOVEMBER, DECEMBER)]
    rows = (
        city_deal_forecast(spark, data_dir).orderBy("city_name", "date_slice").collect()
    )
    assert [(row[:2], row.actual) for row in rows] == [
        (key, counts.get(key, 0)) for key in keys
    ]
    naive_error = sum(
        abs(counts.get((row.city_name, SEPTEMBER), 0) - row.actual) for row in rows
    )
    assert sum(abs(row.forecast - row.actual) for row in rows) < naive_error


def test_forecast_captures_seasonality_and_trend_and_ignores_future_data(
    spark, data_with
):
    train_months = MonthRange(HISTORY.first, SEPTEMBER)
    deals = [
        deal(1, month)
        for month in train_months
        for _ in range(month.month * (month.year - 2023))
    ]
    deals += [
        deal(1, DECEMBER),
        deal(1, DECEMBER, city_name="Birch"),
        deal(1, date(1970, 1, 1)),
    ]
    names = ["Alder", "Alder", "Birch"]
    cities = [
        {"city_id": city_id, "city_name": name} for city_id, name in enumerate(names)
    ]
    assert values(city_deal_forecast(spark, data_with(deals=deals, cities=cities))) == [
        ("Alder", OCTOBER, pytest.approx(20), 0),
        ("Alder", NOVEMBER, pytest.approx(22), 0),
        ("Alder", DECEMBER, pytest.approx(24), 1),
    ]


@pytest.mark.parametrize("folder", ["sample_dir", "large_sample_dir", "awkward_dir"])
def test_clusters_converge_and_fit_no_worse_than_dominant_class_baseline(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    result_df = agent_specialisation_clusters(spark, data_dir)
    averages = ", ".join(
        f"avg({name.removesuffix('_share')}::INT) AS {name}" for name in SHARE_COLUMNS
    )
    expected_sql = f"""
        SELECT rieltor_id, count(*) AS deal_count, {averages}
        FROM base_facts WHERE classed AND rieltor_id IS NOT NULL
        GROUP BY ALL HAVING deal_count >= 10
    """
    assert_same_table(
        result_df.drop("cluster"), query_shared_relations(data_dir, expected_sql)
    )

    agents = result_df.toArrow().to_pandas()
    shares = agents[sorted(SHARE_COLUMNS)]

    def centroid_distances(labels):
        return np.linalg.norm(shares - shares.groupby(labels).transform("mean"), axis=1)

    centroids = shares.groupby(agents.cluster).mean().to_numpy()
    min_dist = np.min(
        [np.linalg.norm(shares - centroid, axis=1) for centroid in centroids], axis=0
    )
    assert agents.cluster.between(0, 4).all()
    assert (centroid_distances(agents.cluster) - min_dist).max() <= 0.01
    assert sum(centroid_distances(agents.cluster) ** 2) <= sum(
        centroid_distances(shares.idxmax(axis=1)) ** 2
    )


def test_band_cuts_find_change_points_and_break_ties_by_lowest_cut(spark):
    hits = {
        "steps": [0, 0, 1, 1, 3],
        "flat": [1] * 5,
        "one_step": [0, 0, 0, 3, 3],
        "short": [0, 3],
    }
    rows = [
        (name, tenure, 3, n) for name in hits for tenure, n in enumerate(hits[name])
    ]
    totals_df = spark.createDataFrame(rows, TENURE_TOTALS)
    bands = {}
    for measure, _, band_no in values(
        with_optimal_bands(totals_df), "measure", "tenure", "band_no"
    ):
        bands.setdefault(measure, []).append(band_no)
    assert bands == {
        "steps": [1, 1, 2, 2, 3],
        "flat": [1, 2, 3, 3, 3],
        "one_step": [1, 2, 2, 3, 3],
    }


def test_band_cuts_match_brute_force_with_many_ties(spark):
    def squared_error(bins):
        cases, hits = map(sum, zip(*bins, strict=True))
        return Fraction(hits * (cases - hits), cases)

    rng, rows, expected = random.Random(0), [], []
    for measure in map(str, range(300)):
        bins = rng.choices(
            [(1, 0), (2, 0), (2, 1), (4, 2), (3, 3)], k=rng.randint(3, 9)
        )
        _, first_cut, second_cut = min(
            (sum(map(squared_error, (bins[:a], bins[a:b], bins[b:]))), a, b)
            for a, b in combinations(range(1, len(bins)), 2)
        )
        for tenure, counts in enumerate(bins):
            rows.append((measure, tenure, *counts))
            expected.append(
                (measure, tenure, 1 + (tenure >= first_cut) + (tenure >= second_cut))
            )
    fitted_df = with_optimal_bands(spark.createDataFrame(rows, TENURE_TOTALS))
    assert values(fitted_df, "measure", "tenure", "band_no") == sorted(expected)


def employment_snapshots(
    employee_id, name, first_month, last_month, tenure=0, **overrides
):
    """Build an employee's snapshots for an inclusive month range in 2025. Names are synthetic."""
    return [
        employee(employee_id, date(2025, month, 1), employee_name=name, **overrides)
        | {"experience_month": tenure + month - first_month}
        for month in range(first_month, last_month + 1)
    ]


def test_links_rehires_across_multiple_employee_ids(spark, data_with):
    data_dir = data_with(
        employees=[
            *employment_snapshots(30, "Ёлкин Пётр", 1, 2, tenure=2) * 2,
            *employment_snapshots(20, " елкин  ПЕТР", 5, 7, city_name="Birch"),
            *employment_snapshots(
                10, "Ёлкин Пётр", 8, 9, city_name="г. Birch", msd_id=None
            ),
        ]
    )
    columns = (
        "employee_id",
        "previous_id",
        "person_id",
        "evidence",
        "months_away",
        "prior_tenure",
    )
    assert values(
        rehire_identity_linking(spark, data_dir), *columns, "adjusted_experience"
    ) == [
        (10, 20, 30, "same_city", 0, 5, "experience_3_6"),
        (20, 30, 30, "same_team", 2, 3, "experience_0_3"),
    ]
    corrections = values(
        returner_band_corrections(spark, data_dir), "date_slice", "rieltor_id"
    )
    expected = [(6, 20), (7, 20), (8, 10), (9, 10)]
    assert [(month.month, agent_id) for month, agent_id in corrections] == expected


def test_name_match_alone_does_not_link_employees(spark, data_with):
    employees = [
        *employment_snapshots(1, "Side by side", 1, 3),
        *employment_snapshots(2, "Side by side", 3, 5),
        *employment_snapshots(3, "Far apart", 1, 2),
        *employment_snapshots(4, "Far apart", 4, 5, city_name="Birch", msd_id=1),
        *employment_snapshots(5, "Two left at once", 1, 2),
        *employment_snapshots(6, "Two left at once", 1, 2),
        *employment_snapshots(7, "Two left at once", 4, 5),
        *employment_snapshots(8, None, 1, 2),
        *employment_snapshots(9, None, 4, 5),
        *employment_snapshots(10, "Nowhere", 1, 2, city_name=None, msd_id=None),
        *employment_snapshots(11, "Nowhere", 4, 5, city_name=None, msd_id=None),
    ]
    assert rehire_identity_linking(spark, data_with(employees=employees)).isEmpty()


def test_rehire_linking_precision_and_recall(spark, large_sample_dir, data_with):
    """Build ground truth by assigning new IDs to employees rehired under their original ID."""
    offset = 10**12
    employees = query_shared_relations(
        large_sample_dir,
        f"""
        WITH returns AS (
            SELECT employee_id, min(period) AS return_month
            FROM (
                SELECT employee_id, period FROM employees
                QUALIFY period > lag(period) OVER (PARTITION BY employee_id ORDER BY period)
                    + INTERVAL 1 MONTH
            )
            GROUP BY ALL
        )
        SELECT e.* REPLACE (employee_id + if(period >= return_month, {offset}, 0) AS employee_id)
        FROM employees AS e LEFT JOIN returns USING (employee_id)
        """,
    ).to_pylist()
    rehire_ids = {
        row["employee_id"] for row in employees if row["employee_id"] >= offset
    }
    links_df = rehire_identity_linking(spark, data_with(employees=employees))
    matches = [
        link
        for link in values(links_df, "employee_id", "previous_id")
        if link[0] in rehire_ids
    ]
    true_positives = sum(new_id == old_id + offset for new_id, old_id in matches)
    assert true_positives / len(matches) > 0.99
    assert true_positives / len(rehire_ids) > 0.9


def test_rehire_linking_has_low_false_positive_rate(spark, large_sample_dir, data_with):
    """Shuffle names across employee IDs so that every link is a false positive."""
    employees = query_shared_relations(large_sample_dir, "FROM employees").to_pylist()
    names = dict(
        sorted((row["employee_id"], row["employee_name"] or "") for row in employees)
    )
    shuffled_names = dict(
        zip(names, random.Random(0).sample(list(names.values()), len(names)))
    )
    renamed = [
        row | {"employee_name": shuffled_names[row["employee_id"]]} for row in employees
    ]
    new_hire_ids = names.keys() - {
        row["employee_id"] for row in employees if row["period"] <= HISTORY.first
    }
    links_df = rehire_identity_linking(spark, data_with(employees=renamed))
    assert links_df.count() < len(new_hire_ids) / 1000
