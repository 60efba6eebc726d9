-- uses: cost_consolidation_job
SELECT * FROM cost_consolidation_job
