"""plans layer of clinicohort."""
