"""Tests for handling JSON with duplicate keys. All job parameters and log lines are synthetic."""

from tests.helpers import create_table_df
from tourledger.analytics.job_logs import validate_job_requests, with_payload
from tourledger.sources.tables import JOB_LINES, JOB_RUNS

DUPLICATE_KEY_JSON = '{"a": 1, "a": 2}'


def test_limit_validation_uses_last_value_regardless_of_type(spark):
    expected_verdicts = {
        DUPLICATE_KEY_JSON: "bad_limit",
        f'5, "max_weeks": [{DUPLICATE_KEY_JSON}]': "bad_limit",
        f'{DUPLICATE_KEY_JSON}, "max_weeks": 5': "ok",
        '0, "max_weeks": null': "ok",
        '"{"': "bad_limit",
    }
    rows = [
        {
            "job_id": n,
            "job_type": "rankings",
            "params_json": f'{{"max_weeks": {value}, "ranking_type": "singles"}}',
        }
        for n, value in enumerate(expected_verdicts)
    ]
    validated_df = validate_job_requests(
        create_table_df(spark, JOB_RUNS, rows)
    ).orderBy("job_id")
    assert [row.verdict for row in validated_df.collect()] == list(
        expected_verdicts.values()
    )


def test_payload_uses_last_value_of_duplicate_result_key(spark):
    valid_result = '"result": {"weeks_scraped": 3}'
    expected_counts = {
        f'{valid_result}, "result": 5': None,
        f'{valid_result}, "result": [{{"weeks_scraped": 4}}]': None,
        f'{valid_result}, "result": "{{\\"weeks_scraped\\": 4}}"': None,
        f'"result": 5, {valid_result}': 3,
        '"result": {"weeks_scraped": 3, "weeks_scraped": 4}': 4,
    }
    rows = [
        {
            "line_no": n,
            "log_channel": "stdout",
            "line_text": f'{{"ok": {DUPLICATE_KEY_JSON}, {fields}}}',
        }
        for n, fields in enumerate(expected_counts)
    ]
    payloads_df = (
        with_payload(create_table_df(spark, JOB_LINES, rows))
        .orderBy("line_no")
        .select("payload.ok", "payload.item_count")
    )
    assert payloads_df.collect() == [
        (True, count) for count in expected_counts.values()
    ]
