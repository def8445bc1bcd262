-- uses: merged_cells
FROM merged_cells
