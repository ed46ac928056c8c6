"""soliloquy: subtitle dumps to a deduplicated monologue corpus, as Spark jobs.

Modules:

* ``soliloquy.functions``: Column expressions (cleaning rules, word counts, sentences,
  release names).
* ``soliloquy.sources``: readers of landed dump lines and raw dump files.
* ``soliloquy.operators``: DataFrame operators (turn extraction, running totals, filters,
  language identification, MinHash/LSH deduplication, caller-supplied functions).
* ``soliloquy.plans``: jobs over a folder of input tables, and the end-to-end run.
* ``soliloquy.streaming``: Structured Streaming jobs.
"""

__version__ = "0.1.0"
