-- uses: archived_cells as cells, period_verdicts
SELECT * FROM period_verdicts
