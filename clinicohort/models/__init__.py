"""models layer of clinicohort."""
