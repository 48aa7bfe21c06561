"""encore: a Spark-native data warehouse for karaoke-kiosk play data.

The package turns raw client logs, song catalog documents and change feeds,
kiosk (machine) records and user sign-ups into clean dimensions, per-song
play features, popularity charts and a live top-10 billboard.

Layout:
    sources/    readers for tables, text logs, document indexes, topics, archives
    sinks/      writers for warehouse tables, serving tables, topics, archives
    functions/  column expressions (JSON, time, address and scoring rules)
    operators/  DataFrame -> DataFrame transformations
    plans/      end-to-end batch jobs and (spark, data_dir) query entry points
    streaming/  Structured Streaming jobs (billboard, archive, catalog sync)
"""

__all__ = ["session"]
