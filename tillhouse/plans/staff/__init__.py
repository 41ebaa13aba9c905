"""Employee payroll, reporting hierarchy and sales performance reports."""
