import pytest

from tests.helpers import assert_same, data_dir
from tidemark.connectors import zendesk as Z

CASES = [
    (Z.ticket_current_state, Z.CURRENT_TICKETS_SQL),
    (Z.ticket_history, Z.TICKET_VERSIONS_SQL),
    (Z.ticket_status_dwell, Z.STATUS_DWELL_SQL),
    (Z.ticket_cursor_filter, Z.CURSOR_FILTER_SQL),
    (Z.normalize_cursors, Z.NORMALIZED_CURSORS_SQL),
    (Z.ticket_comments, Z.TICKET_COMMENTS_SQL),
    (Z.ticket_event_children, Z.EVENT_CHILDREN_SQL),
]


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_ticket_jobs_match_expected_sql(spark, scale, job, sql):
    root = data_dir(scale)
    assert_same(job(spark, root), sql, root)
