"""Run queries on small data while forcing the large-data code paths: salted joins and split files."""

import pytest

from quayside.control import expected_sql as control_sql
from quayside.control import queries as control
from quayside.inbound import expected_sql as inbound_sql
from quayside.inbound import queries as inbound
from quayside.publishing import expected_sql as publishing_sql
from quayside.publishing import queries as publishing
from tests.support.checks import assert_matches_sql


@pytest.mark.usefixtures("large_paths")
@pytest.mark.parametrize(
    ("query", "sql"),
    [
        pytest.param(
            control.control_reconcile, control_sql.CONTROL_RECONCILE, id="split files"
        ),
        pytest.param(
            inbound.duplicate_deliveries,
            inbound_sql.DUPLICATE_DELIVERIES,
            id="salted inner join",
        ),
        pytest.param(
            publishing.file_publish,
            publishing_sql.FILE_PUBLISH,
            id="salted left join and fanned listing",
        ),
    ],
)
def test_large_data_code_paths_match_reference_sql(spark, data_dir, duck, query, sql):
    assert_matches_sql(query(spark, data_dir), duck, sql)
