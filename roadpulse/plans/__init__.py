"""End-to-end jobs: daily reports, network rollups, quality audits, ingestion."""
