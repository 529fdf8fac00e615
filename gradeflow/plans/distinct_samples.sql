-- One row per sample; rows sharing a sample_id are identical copies.
SELECT DISTINCT ON (sample_id) * FROM wine_samples
