"""streaming layer of clinicohort."""
