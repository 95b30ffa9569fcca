"""End-to-end jobs: ingest each input, build and write the corpus, export, publish."""
