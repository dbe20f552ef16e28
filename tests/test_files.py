import json
import random

import pytest
from reelwright.plans import deliveries
from reelwright.sources.tables import FolderTable
from tests.support import plain_rules
from tests.support.compare import assert_same_rows

TWO_STRING_SCHEMA = "a string, b string"


def test_malformed_json_files_are_reported(spark, films, tmp_path):
    deliveries.scan_infobox_files(spark, films.path, str(tmp_path))
    malformed_files = [
        file
        for file in films.rows("infobox_files")
        if plain_rules.parse_json(file["body"], list) is None
    ]
    assert_same_rows(
        FolderTable(spark, str(tmp_path), "unreadable_infobox_files").read(),
        malformed_files,
    )
