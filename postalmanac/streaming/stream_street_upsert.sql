${changed_streets}
