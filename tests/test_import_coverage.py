"""Which services imports covered, against rows worked out by hand."""

from datetime import datetime

from sharescope.operators.imports import import_coverage


def test_coverage_of_services(spark):
    day = lambda n: datetime(2026, 1, n)
    runs = [
        (1, day(1), '{"services": "s3;kms=Key"}'),
        (1, day(2), '{"services": "s3"}'),
        (1, None, '{"services": "iam"}'),
        (2, day(3), '{"services": ["x;s3;y"]}'),
        (2, day(3), "not json"),
        (2, day(3), None),
    ]
    jobs = spark.createDataFrame(runs, "provider_account_id long, end_date timestamp, configuration string")
    accounts = spark.createDataFrame([(1,), (2,), (3,)], "id long")
    resources = spark.createDataFrame([(1, "s3", "bucket"), (1, "s3", "Other"), (3, "kms", "Key")], "provider_account_id long, service string, provider_type string")
    found = {(r[0], r[1]): tuple(r[2:]) for r in import_coverage(jobs, accounts, resources).collect()}
    assert len(found) == 3 * 18
    assert found[1, "s3"] == (day(2), False, 1)
    assert found[1, "kms"] == (day(1), True, 0)
    assert found[1, "iam"] == found[2, "s3"] == (None, True, 0)
    assert found[3, "kms"] == (None, True, 1)
