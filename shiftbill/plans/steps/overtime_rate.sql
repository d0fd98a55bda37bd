-- uses: select_rates
SELECT rate_row, pay_rate, ot_rate, updated_pay_rate, updated_ot_rate FROM select_rates
