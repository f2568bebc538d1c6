"""The profile of the feed against plain counting."""

from collections import Counter

import pytest
from builders import messages

from tradeflow.operators.profiling import profile_fields
from tradeflow.schemas import TRADE_FIELDS


def plain_profile(sent, errors):
    out = []
    for i, field in enumerate(TRADE_FIELDS):
        values = Counter(row[field] for row in sent if row[field] not in (None, ""))
        top = min(values.items(), key=lambda x: (-x[1], x[0].encode()), default=(None, 0))
        out.append((field, i, values.total(), len(sent) - values.total(), sum(field in e for e in errors), len(values), *top))
    return out


def test_no_messages(spark):
    assert sorted(map(tuple, profile_fields(messages(spark, [])).collect())) == sorted((f, i, 0, 0, 0, 0, None, 0) for i, f in enumerate(TRADE_FIELDS))
