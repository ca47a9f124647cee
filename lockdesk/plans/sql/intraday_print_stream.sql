-- The print stream's final position table equals the batch prints.
-- uses: position_prints
SELECT * FROM position_prints
