"""Reports and jobs composed from the operators, plus the SQL that states what each computes."""
