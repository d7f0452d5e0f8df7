"""Default templates for the licence scan, as (SPDX identifier, notice text) pairs.

They cover common one-line statements and distinctive paragraphs from the full licence texts and standard notices.
"""

_STATEMENT_TEMPLATES = (
    "Licensed under {}.",
    "This work is licensed under the {}.",
    "Released under the {}.",
)

_CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "SA": "ShareAlike",
    "ND": "NoDerivatives",
}
_CREATIVE_COMMONS = {
    variant: "-".join(map(_CREATIVE_COMMONS_TERMS.get, variant.split("-")))
    for variant in ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
}

_GNU_LICENSES = {
    "GPL-1.0": ("GNU General Public License", "1"),
    "GPL-2.0": ("GNU General Public License", "2"),
    "GPL-3.0": ("GNU General Public License", "3"),
    "LGPL-2.0": ("GNU Library General Public License", "2"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3"),
    "AGPL-3.0": ("GNU Affero General Public License", "3"),
}

_LICENSE_NAMES = [
    ("MIT", "MIT License"),
    ("ISC", "ISC License"),
    ("BSD-2-Clause", "BSD 2-Clause License"),
    ("BSD-3-Clause", "BSD 3-Clause License"),
    ("Apache-2.0", "Apache License, Version 2.0"),
    ("MPL-2.0", "Mozilla Public License, version 2.0"),
    *(
        (license_id, f"{name}, version {version}")
        for license_id, (name, version) in _GNU_LICENSES.items()
    ),
    ("CC0-1.0", "CC0 1.0"),
    *((f"CC-{variant}-4.0", f"CC {variant} 4.0") for variant in _CREATIVE_COMMONS),
    *(
        (f"CC-{variant}-4.0", f"Creative Commons {name} 4.0 License")
        for variant, name in _CREATIVE_COMMONS.items()
    ),
]

_GNU_NOTICE = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the {} as published by "
    "the Free Software Foundation, either version {} of the License, or (at your option) any later version."
)

_DOCUMENTATION_NOTICE = (
    "Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free "
    "Documentation License, Version {} or any later version published by the Free Software Foundation; with no "
    "Invariant Sections, no Front-Cover Texts, and no Back-Cover Texts."
)

# The BSD licence grant, followed by its conditions.
_BSD_TERMS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met:",
    "Redistributions of source code must retain the above copyright notice, this list of conditions and the following "
    "disclaimer.",
    "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
    "following disclaimer in the documentation and/or other materials provided with the distribution.",
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission.",
)

_STANDARD_NOTICES = [
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
        "conditions:",
    ),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at",
    ),
    (
        "Apache-2.0",
        "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
    ),
    # Files may format the grant and conditions as one paragraph, two paragraphs, or one paragraph per clause.
    *(
        (f"BSD-{last}-Clause", " ".join(_BSD_TERMS[first : last + 1]))
        for last in (2, 3)
        for first in (0, 1, last)
    ),
    (
        "BSD-3-Clause",
        "The name of the author may not be used to endorse or promote products derived from this software without "
        "specific prior written permission.",
    ),
    (
        "Artistic-1.0",
        "The intent of this document is to state the conditions under which a Package may be copied, such that the "
        "Copyright Holder maintains some semblance of artistic control over the development of the package, while "
        "giving the users of the package the right to use and distribute the Package in a more-or-less customary "
        "fashion, plus the right to make reasonable modifications.",
    ),
    (
        "MPL-1.1",
        'The contents of this file are subject to the Mozilla Public License Version 1.1 (the "License"); you may not '
        "use this file except in compliance with the License. You may obtain a copy of the License at",
    ),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
        "not distributed with this file, You can obtain one at",
    ),
    *(
        (license_id, _GNU_NOTICE.format(*parts))
        for license_id, parts in _GNU_LICENSES.items()
    ),
    *(
        (f"GFDL-{version}", _DOCUMENTATION_NOTICE.format(version))
        for version in ("1.2", "1.3")
    ),
    ("PSF-2.0", "Python Software Foundation License Version 2"),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
]

EXTENDED_BY = {"BSD-2-Clause": "BSD-3-Clause"}
"""Maps a licence to another that contains its full text. If a file matches both, the longer one takes precedence."""

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"
"""Identifies a notice that grants no rights. Many licence headers start with one, so other matches take precedence."""

NOTICES: tuple[tuple[str, str], ...] = (
    *(
        (license_id, template.format(name))
        for license_id, name in _LICENSE_NAMES
        for template in _STATEMENT_TEMPLATES
    ),
    *(
        (license_id, f"SPDX-License-Identifier: {license_id}")
        for license_id in dict(_LICENSE_NAMES)
    ),
    *_STANDARD_NOTICES,
    (ALL_RIGHTS_RESERVED, "All rights reserved."),
    (ALL_RIGHTS_RESERVED, "Copyright (c). All rights reserved."),
)
