"""functions layer of clinicohort."""
