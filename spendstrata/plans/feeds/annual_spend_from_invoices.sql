SELECT account_id, invoice_year, n_lines, cents[1] AS fresh_cents, cents[2] AS milk_cents, cents[3] AS grocery_cents,
       cents[4] AS frozen_cents, cents[5] AS detergents_paper_cents, cents[6] AS delicassen_cents, is_valid
FROM account_years
