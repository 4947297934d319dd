from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import pytest
from postalmanac.sources.archive import restore_releases
from tests.support import settings, table

RELEASE_DATE = date(2026, 3, 2)


def test_restored_files_match_archived_bytes(spark):
    rows = [
        (9, RELEASE_DATE, "A.TXT", b""),
        (5, RELEASE_DATE, "A.TXT", b"\xe9\xff\r"),
        (7, RELEASE_DATE, "A.TXT", None),
    ]
    rows += [(1, RELEASE_DATE, "EMPTY.TXT", None), (2, RELEASE_DATE, "../up", b"x")]
    folder = Path(
        urlparse(
            restore_releases(table(spark, "release_lines", rows))[RELEASE_DATE]
        ).path
    )
    files = {path.name: path.read_bytes() for path in folder.glob("[!.]*")}
    assert files == {"A.TXT": b"\xe9\xff\r\n\n", "EMPTY.TXT": b""}
    assert list(folder.parent.iterdir()) == [folder]
