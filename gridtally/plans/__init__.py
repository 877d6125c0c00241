"""ETL jobs: raw ingestion, the warehouse build and event replay."""
