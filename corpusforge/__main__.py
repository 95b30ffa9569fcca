"""Command-line entry point, for ``spark-submit`` or ``python -m corpusforge``.

    python -m corpusforge build   --tables DIR --output DIR [--languages COBOL REXX RPGLE] [--no-repo-tables]
                                  [--max-unreadable 0.05] [--catalog-folders DIR]
    python -m corpusforge export  --tables DIR --output DIR [--languages REXX]
    python -m corpusforge publish --target DIR FILE.jsonl [FILE.jsonl ...]

``--tables`` is a folder of ``<name>.parquet`` input tables.  Each command
prints its report as JSON lines on standard output.
"""

from __future__ import annotations

import argparse
import json
import sys

from corpusforge.config import DEFAULT_EXPORT_LANGUAGES, DEFAULT_LANGUAGES, CorpusConfig


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="corpusforge", description="Build, export and publish a mainframe code corpus.")
    sub = p.add_subparsers(dest="command", required=True)
    b = sub.add_parser("build", help="build the corpus and write it as JSONL")
    b.add_argument("--tables", required=True)
    b.add_argument("--output", required=True)
    b.add_argument("--languages", nargs="*", default=list(DEFAULT_LANGUAGES))
    b.add_argument("--no-repo-tables", action="store_true")
    b.add_argument("--catalog-folders", default=None,
                   help="read the catalog from one Parquet folder per language under this folder")
    b.add_argument("--max-unreadable", type=float, default=None,
                   help="fail when more than this share of fetched catalog rows is unreadable")
    e = sub.add_parser("export", help="write one JSONL output per catalog language")
    e.add_argument("--tables", required=True)
    e.add_argument("--output", required=True)
    e.add_argument("--languages", nargs="*", default=list(DEFAULT_EXPORT_LANGUAGES))
    e.add_argument("--catalog-folders", default=None,
                   help="read the catalog from one Parquet folder per language under this folder")
    u = sub.add_parser("publish", help="append JSONL files to the published dataset")
    u.add_argument("--target", required=True)
    u.add_argument("paths", nargs="+")
    return p


def _print_rows(df) -> None:
    for row in df.toLocalIterator():
        print(json.dumps(row.asDict(recursive=True), default=str))


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    from corpusforge.session import build_session
    from corpusforge.sources.tables import read_blob_store, read_catalog, read_catalog_by_language, read_repo_tables

    spark = build_session()

    def catalog():
        if getattr(args, "catalog_folders", None):
            return read_catalog_by_language(spark, args.catalog_folders, args.languages)
        return read_catalog(spark, args.tables)

    if args.command == "build":
        from corpusforge.plans.build import build_corpus

        result = build_corpus(
            spark, args.output, catalog(), read_blob_store(spark, args.tables),
            None if args.no_repo_tables else read_repo_tables(spark, args.tables), args.languages,
            CorpusConfig(max_unreadable_fraction=args.max_unreadable),
        )
        _print_rows(result.report)
        _print_rows(result.counts)
    elif args.command == "export":
        from corpusforge.plans.export import export_languages

        result = export_languages(
            spark, catalog(), read_blob_store(spark, args.tables), args.output,
            args.languages,
        )
        for language, n in result.counts.items():
            print(json.dumps({"language": language, "n_rows": n}))
    else:
        from corpusforge.plans.publish import publish_corpus

        dataset = publish_corpus(spark, args.paths, args.target)
        print(json.dumps({"target": args.target, "n_rows": dataset.count()}))
    return 0


if __name__ == "__main__":
    sys.exit(main())
