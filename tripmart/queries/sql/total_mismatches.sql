SELECT * FROM $billing_gaps WHERE abs(gap) > 0.01
