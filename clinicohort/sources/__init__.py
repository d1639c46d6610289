"""sources layer of clinicohort."""
