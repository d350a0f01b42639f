FROM $validate_uploads
