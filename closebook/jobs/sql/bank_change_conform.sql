-- uses: checked_bank_changes
SELECT * EXCLUDE (arrived_at) FROM checked_bank_changes
