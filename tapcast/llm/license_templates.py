"""Text templates for common licenses and license notices, keyed by SPDX identifier."""

_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: Redistributions of source code must retain the above copyright
notice, this list of conditions and the following disclaimer. Redistributions in binary form must reproduce the
above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
materials provided with the distribution."""

# License grants and conditions, or standard file headers. Disclaimers are omitted because they are nearly identical.
_LICENSE_TEXTS = {
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
        in compliance with the License. You may obtain a copy of the License at""",
    "Artistic-1.0": """The intent of this document is to state the conditions under which a Package may be copied,
        such that the Copyright Holder maintains some semblance of artistic control over the development of the
        package, while giving the users of the package the right to use and distribute the Package in a
        more-or-less customary fashion, plus the right to make reasonable modifications.""",
    "BSD-2-Clause": _BSD_CONDITIONS,
    "BSD-3-Clause": f"""{_BSD_CONDITIONS} Neither the name of the copyright holder nor the names of its contributors
        may be used to endorse or promote products derived from this software without specific prior written
        permission.""",
    "CC0-1.0": """To the greatest extent permitted by, but not in contravention of, applicable law, Affirmer hereby
        overtly, fully, permanently, irrevocably and unconditionally waives, abandons, and surrenders all of
        Affirmer's Copyright and Related Rights and associated claims and causes of action""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    "LGPL-3.0": """This version of the GNU Lesser General Public License incorporates the terms and conditions of
        version 3 of the GNU General Public License, supplemented by the additional permissions listed below.""",
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
        copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
        following conditions: The above copyright notice and this permission notice shall be included in all copies
        or substantial portions of the Software.""",
    "MPL-1.1": """The contents of this file are subject to the Mozilla Public License Version 1.1 (the "License");
        you may not use this file except in compliance with the License. You may obtain a copy of the License at""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
        the MPL was not distributed with this file, You can obtain one at""",
    "Unlicense": """This is free and unencumbered software released into the public domain. Anyone is free to copy,
        modify, publish, use, compile, sell, or distribute this software, either in source code form or as a
        compiled binary, for any purpose, commercial or non-commercial, and by any means.""",
}

# Key phrases from one-line notices, such as "Released under the MIT License."
_NOTICES = {
    "Apache-2.0": "under the Apache License, Version 2.0",
    "BSD-2-Clause": "under the BSD 2-Clause License",
    "BSD-3-Clause": "under the BSD 3-Clause License",
    "CC0-1.0": "under CC0 1.0",
    "ISC": "under the ISC License",
    "LicenseRef-All-Rights-Reserved": "All rights reserved",
    "MIT": "under the MIT License",
    "MPL-2.0": "under the Mozilla Public License, Version 2.0",
}

_GNU_LICENSES = {
    "AGPL-3.0": ("GNU Affero General Public License", "3"),
    "GPL-1.0": ("GNU General Public License", "1"),
    "GPL-2.0": ("GNU General Public License", "2"),
    "GPL-3.0": ("GNU General Public License", "3"),
    "LGPL-2.0": ("GNU Library General Public License", "2"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3"),
}
_GNU_TEMPLATES = (
    "under the {}, version {}",
    """is free software: you can redistribute it and/or modify it under the terms of the {} as published by the Free
    Software Foundation, either version {} of the License, or (at your option) any later version.""",
)
_GNU_MANUAL_NOTICE = """Permission is granted to copy, distribute and/or modify this document under the terms of the
GNU Free Documentation License, Version {} or any later version published by the Free Software Foundation"""

_CREATIVE_COMMONS_LICENSES = {
    "BY": "Attribution",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-SA": "Attribution-ShareAlike",
}

_TEXT_TEMPLATES = (
    *_LICENSE_TEXTS.items(),
    *_NOTICES.items(),
    *(
        (spdx_id, template.format(*parts))
        for spdx_id, parts in _GNU_LICENSES.items()
        for template in _GNU_TEMPLATES
    ),
    *(
        (f"GFDL-{version}", _GNU_MANUAL_NOTICE.format(version))
        for version in ("1.2", "1.3")
    ),
    *(
        (f"CC-{code}-{version}", f"under {name} {version}")
        for code, full_name in _CREATIVE_COMMONS_LICENSES.items()
        for name in (f"CC {code}", f"a Creative Commons {full_name}")
        for version in ("3.0", "4.0")
    ),
)
_SPDX_IDENTIFIERS = sorted(
    {spdx_id for spdx_id, _ in _TEXT_TEMPLATES if not spdx_id.startswith("LicenseRef")}
)

TEMPLATES = (
    *_TEXT_TEMPLATES,
    *(
        (spdx_id, f"SPDX-License-Identifier: {spdx_id}")
        for spdx_id in _SPDX_IDENTIFIERS
    ),
)

# Prefilter that every template must match. Only text near a keyword match is compared with the templates.
LICENSE_KEYWORD_PATTERN = (
    r"(?i)licen[cs]|copyright|redistribut|permission"
    r"|rights\W+reserved|public\W+domain|creative\W+commons|cc\W*(?:by|0)"
)

# Adding, removing or replacing any of these words, or any number, changes which license the text refers to.
# "under" is included because a notice without it only mentions the license.
SIGNIFICANT_WORDS = frozenset(
    """affero agpl apache artistic bsd cc commercial documentation except gfdl gnu gpl isc lesser lgpl library mit
    mozilla mpl nc nd neither never no noderivatives non noncommercial nor not only prohibited sa sharealike under
    without""".split()
)
