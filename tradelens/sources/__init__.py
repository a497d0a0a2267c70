"""Table access: declared schemas, loading, validated ingest and upserts."""
