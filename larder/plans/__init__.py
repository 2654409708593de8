"""Pipeline layers: bronze decoding, silver facts, gold marts and dashboards."""
