-- The model task publishes the grid of its date.
-- uses: pt_grid
SELECT * FROM pt_grid
