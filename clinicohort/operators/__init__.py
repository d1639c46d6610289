"""operators layer of clinicohort."""
