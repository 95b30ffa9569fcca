"""corpusforge: build a training corpus of mainframe source code with Spark.

The library reads two kinds of raw input -- a file catalog whose contents sit
in a gzip blob store, and a repository export made of ``files``, ``contents``
and ``licenses`` tables -- keeps files by extension, size, line count and
token count, labels their languages and licenses, maps both inputs to one
13-column corpus record, writes the corpus as JSONL and appends it to a
published dataset.

Every step is a DataFrame transformation that composes with
``DataFrame.transform``; the end-to-end jobs live in :mod:`corpusforge.plans`.
"""

from corpusforge.config import CorpusConfig, Limits
from corpusforge.schema import CORPUS_COLUMNS, CORPUS_SCHEMA

__all__ = ["CORPUS_COLUMNS", "CORPUS_SCHEMA", "CorpusConfig", "Limits"]
