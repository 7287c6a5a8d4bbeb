-- The core and the five stages under each other, with their place in the order of sources.
-- uses: prepare_core, harmonize_ose, harmonize_rms, harmonize_pdx, harmonize_gct, harmonize_solid
SELECT *, 0 AS source_rank FROM prepare_core
UNION ALL BY NAME SELECT *, 1 AS source_rank FROM harmonize_ose
UNION ALL BY NAME SELECT *, 2 AS source_rank FROM harmonize_rms
UNION ALL BY NAME SELECT *, 3 AS source_rank FROM harmonize_pdx
UNION ALL BY NAME SELECT *, 4 AS source_rank FROM harmonize_gct
UNION ALL BY NAME SELECT *, 5 AS source_rank FROM harmonize_solid
