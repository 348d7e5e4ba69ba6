"""Keys and dependencies against a search over all column sets."""

import os
import random
from collections import Counter
from itertools import combinations

import pytest

from tablewash import preset
from tablewash.plans import target_reports
from tests.conftest import data_root


def plain_version(names, rows):
    rows, found, keys = list(set(rows)), Counter(), []
    for size in (1, 2, 3):
        for s in combinations(range(len(names)), size):
            gone = len(rows) - len({tuple(r[c] for c in s) for r in rows})
            if rows and not any(set(k) <= set(s) for k in keys) and 100 * gone <= len(rows):
                keys.append(s)
                found[("key", ",".join(names[c] for c in s), None, gone)] += 1
    for a in range(len(names)):
        for b in range(len(names)):
            if rows and a != b and (a,) not in keys:
                most = {}
                for (x, _), n in Counter((r[a], r[b]) for r in rows).items():
                    most[x] = max(n, most.get(x, 0))
                if 100 * (gone := len(rows) - sum(most.values())) <= len(rows):
                    found[("dependency", names[a], names[b], gone)] += 1
    return found


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_loaded_target(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    rows = [tuple(r) for r in target_reports.loaded(spark, data_dir).select(*preset.TARGET_COLUMNS).collect()]
    got = target_reports.discover_keys_and_dependencies(spark, data_dir)
    assert Counter(map(tuple, got.collect())) == plain_version(preset.TARGET_COLUMNS, rows)
