"""Following event logs while they are written.  All log lines are made up for the tests."""

import io

from tidepool.session import fresh_dir
from tidepool.sources import eventlogs

START = '{"Event":"SparkListenerApplicationStart","App ID":"app-1","App Name":"etl"}\n'
FAILED = '{"Event":"SparkListenerJobEnd","Job ID":%d,"Completion Time":1000,"Job Result":{"Result":"JobFailed","Exception":{"Message":"disk full"}}}\n'


def test_every_line_belongs_to_one_span(monkeypatch):
    monkeypatch.setattr(eventlogs, "BLOCK", 3)
    text = b"one\n\nthree is long\n4\nunfinished"
    for width in range(1, len(text) + 2):
        spans = [(at, min(at + width, len(text))) for at in range(0, len(text), width)]
        assert [line for span in spans for line in eventlogs.lines_ending_in(io.BytesIO(text), *span)] == [b"one", b"", b"three is long", b"4"]
