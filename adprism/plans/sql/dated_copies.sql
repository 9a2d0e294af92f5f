-- The copies on either side of the temporal split.
-- uses: build_copy_table, copy_temporal_split
SELECT build_copy_table.*, split FROM build_copy_table JOIN copy_temporal_split USING (copy_id) WHERE split IS NOT NULL
