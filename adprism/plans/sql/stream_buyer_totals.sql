-- uses: rollup_buyers
SELECT * EXCLUDE (med_amount, state) FROM rollup_buyers
