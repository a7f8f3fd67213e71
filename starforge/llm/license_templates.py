"""Templates for common license texts and notices, as (label, template) pairs."""

# Short phrases that identify a license anywhere in a document.
MENTIONS = (
    ("mit", "under the MIT license"),
    ("apache-2", "Apache License, Version 2"),
    ("cc-by-nc", "CC BY-NC"),
)

_LICENSE = '<<var;match="license|licence">>'
_LICENSED_UNDER = """<<var;match="licensed|licenced|released|distributed|published|available">> under
    <<beginOptional>> the terms of <<endOptional>> <<var;match="the|a|an|">>"""

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of
    <<var;words=10>> to deal in the <<var;words=2>> without restriction, including without
    limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
    copies of the <<var;words=2>>, and to permit persons to whom the <<var;words=3>> furnished to do
    so, subject to the following conditions: The above copyright notice and this permission notice
    <<beginOptional>> (including the next paragraph) <<endOptional>> shall be included in all copies
    or substantial portions of the <<var;match="Software|Materials">>.
    <<beginOptional>> THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND
    <<endOptional>>"""

_ISC = """Permission to use, copy, modify, <<var;match="and|and/or">> distribute this software for
    any purpose with or without fee is hereby granted, provided that the above copyright notice and
    this permission notice appear in all copies."""

_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without
    modification, are permitted provided that the following conditions are met:
    <<var;words=1>> Redistributions of source code must retain the above copyright notice, this list
    of conditions and the following disclaimer.
    <<var;words=1>> Redistributions in binary form must reproduce the above copyright notice, this
    list of conditions and the following disclaimer in the documentation and/or other materials
    provided with the distribution."""
_BSD_NO_ENDORSEMENT = """<<var;words=1>> <<var;match="Neither the name|The name|The names">> of
    <<var;words=20>> be used to endorse or promote products derived from this software without
    specific prior written permission."""
_BSD_DISCLAIMER = 'THIS SOFTWARE IS PROVIDED <<var;words=12>> "AS IS"'

_APACHE_NOTICE = f"""{_LICENSED_UNDER} Apache <<beginOptional>> {_LICENSE} <<endOptional>>
    <<var;match="Version 2|v2|2">> <<beginOptional>> .0 <<endOptional>>"""

_MOZILLA_NOTICE = f"""<<beginOptional>> This Source Code Form is subject to the terms of the
    <<endOptional>> Mozilla Public {_LICENSE}, <<var;match="v.|version|">> 2.0"""

# Maps each label to (license name after "GNU", abbreviation, version).
_GNU_LICENSES = {
    "gpl-2": ("General", "GPL", "2"),
    "gpl-3": ("General", "GPL", "3"),
    "lgpl-2.1": ("Lesser General", "LGPL", "2.1"),
    "lgpl-3": ("Lesser General", "LGPL", "3"),
    "agpl-3": ("Affero General", "AGPL", "3"),
}
_GNU_NOTICE = """GNU {name} Public {license}
    <<var;match="as published by the Free Software Foundation|">> <<var;match="either|">>
    <<var;match="version {version}|v{version}">>"""
_GNU_SHORT_NOTICE = """{under} <<var;match="GNU|">>
    <<var;match="{short} {version}|{short}v{version}|{short} v{version}">>"""

# The terms that follow "Creative Commons Attribution" for each label.
_NON_COMMERCIAL = '<<var;match="NonCommercial|Non-Commercial">>'
_SHARE_ALIKE = '<<var;match="ShareAlike|Share-Alike">>'
_NO_DERIVATIVES = '<<var;match="NoDerivatives|NoDerivs|No-Derivatives">>'
_CC_LICENSES = {
    "cc-by": "",
    "cc-by-sa": _SHARE_ALIKE,
    "cc-by-nd": _NO_DERIVATIVES,
    "cc-by-nc": _NON_COMMERCIAL,
    "cc-by-nc-sa": _NON_COMMERCIAL + _SHARE_ALIKE,
    "cc-by-nc-nd": _NON_COMMERCIAL + _NO_DERIVATIVES,
}
_CC_VERSION = '<<var;match="2.0|2.5|3.0|4.0|license|licence">>'

_SPDX_IDS = {
    "mit": "MIT",
    "apache-2": "Apache-2.0",
    "isc": "ISC",
    "mpl-2": "MPL-2.0",
} | {label: label for label in ("bsd-2-clause", "bsd-3-clause", *_GNU_LICENSES)}

NOTICES = (
    ("mit", _MIT),
    ("mit", f"{_LICENSED_UNDER} MIT {_LICENSE}"),
    ("isc", _ISC),
    ("bsd-2-clause", f"{_BSD_CONDITIONS} {_BSD_DISCLAIMER}"),
    ("bsd-3-clause", f"{_BSD_CONDITIONS} {_BSD_NO_ENDORSEMENT} {_BSD_DISCLAIMER}"),
    ("apache-2", _APACHE_NOTICE),
    ("mpl-2", _MOZILLA_NOTICE),
    ("cc0", "CC0 1.0 <<beginOptional>> Universal <<endOptional>>"),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    ("all-rights-reserved", "All rights reserved."),
    *(
        (
            label,
            template.format(
                name=name,
                short=abbreviation,
                version=version,
                license=_LICENSE,
                under=_LICENSED_UNDER,
            ),
        )
        for label, (name, abbreviation, version) in _GNU_LICENSES.items()
        for template in (_GNU_NOTICE, _GNU_SHORT_NOTICE)
    ),
    *(
        (label, f"{name} {_CC_VERSION}")
        for label, terms in _CC_LICENSES.items()
        for name in (label, f"Creative Commons Attribution {terms}")
    ),
    *(
        (label, f"SPDX-License-Identifier: {spdx_id}")
        for label, spdx_id in _SPDX_IDS.items()
    ),
)
