"""Property tests: the Spark text rules agree with Python's own on generated strings."""

from __future__ import annotations

import base64
import binascii
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from corpusforge.functions.codecs import base64_text
from corpusforge.functions.text import line_count, strip_whitespace, whitespace_token_count

# Every line-break and white-space character Python knows, a few look-alikes that are
# neither (zero-width space, word joiner, BOM), and ordinary letters.
SPECIAL = (
    "\n\r\x0b\x0c\x1c\x1d\x1e\x1f\x85\xa0\u1680\u2028\u2029\u202f\u205f\u3000\t "
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u200b\u2060\ufeff"
)
TEXT = st.text(alphabet=st.sampled_from(list(SPECIAL) + list("abé中")), max_size=40)
B64 = st.text(alphabet=st.sampled_from(list("QWERTYabc019+/=") + [" ", "\n", "-", "_"]), max_size=12)

SETTINGS = settings(max_examples=30, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(TEXT, min_size=1, max_size=40))
def test_counts_match_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select(line_count("t"), whitespace_token_count("t"), strip_whitespace("t")).collect()
    assert [tuple(r) for r in got] == [(len(t.splitlines()), len(t.split()), t.strip()) for t in texts]


def _python_base64(s: str):
    """The rule written directly: standard alphabet, optional but complete padding."""
    if not re.fullmatch(r"(?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{2}(?:==)?|[A-Za-z0-9+/]{3}=?)?", s):
        return None
    try:
        return base64.b64decode(s + "=" * (-len(s) % 4), validate=True).decode("latin-1")
    except binascii.Error:
        return None


@SETTINGS
@given(st.lists(B64, min_size=1, max_size=40))
def test_base64_matches_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(base64_text("v")).collect()]
    assert got == [_python_base64(v) for v in values]
